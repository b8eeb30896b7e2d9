"""Exceptions that abort a job before it can corrupt a table."""


class LoadRefused(ValueError):
    """Raised when the input is empty or malformed. No data is written."""


class TableMissing(LookupError):
    """Raised when a required table has not been written by an upstream job."""
