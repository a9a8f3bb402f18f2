"""Custom exceptions raised by Tallybook jobs."""


class LoadValidationError(Exception):
    """Raised when a strict load finds invalid input, before anything is written."""
