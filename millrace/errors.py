"""Exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when the format or content of a job's input is invalid."""


class VerificationError(RuntimeError):
    """Raised when a job's output fails verification."""
