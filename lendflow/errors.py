"""Base exception for failures that an operator can act on without reading a stack trace."""


class LendflowError(Exception):
    """Raised when a job fails for a reason explained by the error message."""
