"""Exceptions raised by cytobin jobs."""

from pyspark.sql import DataFrame

MAX_EXAMPLES = 10


class CytobinError(Exception):
    """Base class for errors in a job's data or stored state."""


class DataQualityError(CytobinError):
    """An input or result violates a constraint that the job depends on."""


class StoreConflictError(CytobinError):
    """The output folder contains results from different inputs, which must not be mixed with this run's."""


def raise_if_any(
    violations: DataFrame,
    message: str,
    error_cls: type[CytobinError] = DataQualityError,
) -> None:
    """Raise `error_cls` if `violations` is not empty, listing up to `MAX_EXAMPLES` rows in sorted order."""
    examples = violations.orderBy(*violations.columns).take(MAX_EXAMPLES)
    if examples:
        details = "; ".join(" ".join(str(value) for value in row) for row in examples)
        raise error_cls(f"{message}: {details}")
