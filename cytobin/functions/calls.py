"""Column expressions for site calls: rows with `chrom`, 1-based `pos`, `context`, `mc` and `cov`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation rule names returned by `first_failed_call_rule`, in order of precedence.
CALL_RULES = ("missing_number", "bad_position", "negative_count", "mc_above_cov")


def context_matches(context: str, column: str = "context") -> Column:
    """Check whether a call matches the given context, ignoring case.

    `CGN` matches any context starting with CG, `CHN` matches a C followed by anything but G, and any other
    value must match exactly. `CGN` and `CHN` use prefix filters to allow Parquet predicate pushdown.
    """
    starts_with_cg = " OR ".join(
        f"`{column}` LIKE '{prefix}%'" for prefix in ("CG", "cg", "Cg", "cG")
    )
    if context.upper() == "CGN":
        return F.expr(starts_with_cg)
    if context.upper() == "CHN":
        starts_with_c = f"`{column}` LIKE 'C%' OR `{column}` LIKE 'c%'"
        return F.expr(
            f"({starts_with_c}) AND length(`{column}`) >= 2 AND NOT ({starts_with_cg})"
        )
    return F.upper(column) == context.upper()


def is_valid_call() -> Column:
    """Check whether the position and counts are in range; null if one is null and no other check fails."""
    return F.expr("pos >= 1 AND mc >= 0 AND mc <= cov")


def first_failed_call_rule() -> Column:
    """Return the name of the first validation rule that a call fails, or null for a valid call."""
    return F.expr(
        """CASE WHEN pos IS NULL OR mc IS NULL OR cov IS NULL THEN 'missing_number'
                WHEN pos < 1 THEN 'bad_position'
                WHEN mc < 0 OR cov < 0 THEN 'negative_count'
                WHEN mc > cov THEN 'mc_above_cov' END"""
    )


def bin_start(bin_size: int) -> Column:
    """Return the 0-based start of the bin containing `pos`. Position `bin_size` falls in the first bin."""
    return F.expr(f"IF(pos >= 1, (pos - 1) DIV {bin_size} * {bin_size}, NULL)")
