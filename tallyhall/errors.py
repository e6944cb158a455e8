"""Custom exceptions raised by the library."""


class DataValidationError(ValueError):
    """Raised when input data is invalid. The message describes the problem and its location."""
