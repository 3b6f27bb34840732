"""Recoverable errors. An operation that raises either one leaves all data unchanged."""


class InvalidInputError(ValueError):
    """Raised when input rows or a request fail validation."""


class WriteConflictError(RuntimeError):
    """Raised when a commit conflicts with another job's commit. Retry the job."""
