"""Exceptions that abort a job before it publishes any output."""

from pyspark.sql import DataFrame


class CostloomError(Exception):
    """Base class for all costloom exceptions."""


class SchemaError(CostloomError):
    """Raised when a table or declared column is missing, or a column has the wrong type."""


class MissingTableError(SchemaError):
    """Raised when a table does not exist at the given location."""


class OutOfSyncError(CostloomError):
    """Raised when a gated update finds a price master out of sync with the stored costs."""


class PublishConflictError(CostloomError):
    """Raised when publishing would overwrite the changes of a concurrent job that published first."""


class VerificationError(CostloomError):
    """Raised when a job's output fails validation."""


class RejectedRowsError(CostloomError):
    """Raised when rows fail a validation check. `rows` holds all the rejected rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows

    @classmethod
    def unless_empty(cls, rows: DataFrame, message: str) -> None:
        """Raise this error with `rows` attached, unless `rows` is empty."""
        if not rows.isEmpty():
            raise cls(message, rows)


class InvalidKeysError(RejectedRowsError):
    """Raised when a table contains null or duplicate keys."""


class AmbiguousPricesError(RejectedRowsError):
    """Raised when a job in strict mode finds conflicting prices."""
