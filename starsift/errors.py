"""Exceptions that abort a job."""


class JobError(RuntimeError):
    """Base class for errors that deliberately abort a job before it publishes invalid data."""


class MissingInput(JobError):
    """A required table, file or run is missing or empty."""


class SchemaMismatchError(JobError):
    """A table has missing columns or unexpected column types."""


class InvalidCatalogError(JobError):
    """A rule catalog or catalog release is invalid."""


class CountMismatchError(JobError):
    """Rows were lost or duplicated between two steps."""


class GateClosed(JobError):
    """The run failed a quality, cost or acceptance gate."""


def reconcile(description: str, actual: int, expected: int) -> None:
    """Raise :class:`CountMismatchError` if the actual and expected counts differ."""
    if actual != expected:
        raise CountMismatchError(f"{description}: found {actual}, expected {expected}")
