"""Exceptions that fail a job before it writes incorrect data."""


class InputError(ValueError):
    """Raised when an input table or the field mapping is missing or invalid."""


class MissingTableError(LookupError):
    """Raised when a step depends on an upstream table that has not been written."""
