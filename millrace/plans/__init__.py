"""Utilities for scalable query plans: size limits, skew handling, checkpointing and storage."""
