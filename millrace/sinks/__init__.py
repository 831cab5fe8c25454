"""Output sinks: tables with upsert support, JSON Lines, text reports and PNG files."""
