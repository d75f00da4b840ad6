"""Validate a DataFrame against data quality rules, as a report or as an inline assertion in the query plan.

A rule maps a name to a column of per-row violation counts. True counts as one violation and null as none.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytobin.errors import MAX_EXAMPLES, DataQualityError
from cytobin.functions.text import quoted_col
from cytobin.scaling.keys import salt_column

Rules = Mapping[str, Column]

# Spark wraps task errors in other exceptions, so the message is delimited for later extraction.
_GUARD_MESSAGE = "<<%s is broken by %s>>"


def rules_from_status_column(column: str, *rule_names: str) -> Rules:
    """Build rules from a status or reason column that holds the name of the violated rule."""
    return {name: quoted_col(column) == name for name in rule_names}


def check_rules(
    df: DataFrame, rules: Rules, example_column: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return one row per `rule`, including passing rules, with its exact `violations` count and `examples`.

    Examples are the smallest distinct `example_column` values of the violating rows, as strings; nulls are counted
    but not listed. The input is scanned once, and only violations are shuffled. Examples are first limited per
    salt bucket to avoid skew, even when every row violates the same rule.
    """
    counts = {name: rule.cast("bigint") for name, rule in rules.items()}
    rule_structs = (
        F.struct(F.lit(name).alias("rule"), count.alias("violations"))
        for name, count in counts.items()
    )
    total_violations = F.expr("sum(violations) AS violations")
    example_window = Window.partitionBy("rule", "salt").orderBy(
        F.asc_nulls_last("example")
    )
    per_salt = (
        df.filter(reduce(or_, (count > 0 for count in counts.values())))
        .select(
            quoted_col(example_column).cast("string").alias("example"),
            F.inline(F.array(*rule_structs)),
        )
        .filter("violations > 0")
        .groupBy("rule", "example")
        .agg(total_violations)
        .withColumn("salt", salt_column(df.sparkSession, "example"))
        .withColumn(
            "example",
            F.when(
                F.row_number().over(example_window) <= max_examples, F.col("example")
            ),
        )
        .groupBy("rule", "salt")
        .agg(total_violations, F.expr("collect_list(example) AS examples"))
    )
    rule_names = F.explode(F.lit(list(rules))).alias("rule")
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        rule_names, F.expr("0 AS violations")
    )
    examples = F.expr(
        f"slice(sort_array(flatten(collect_list(examples))), 1, {max_examples}) AS examples"
    )
    return (
        per_salt.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("rule")
        .agg(total_violations, examples)
    )


def assert_rules(
    df: DataFrame, rules: Rules, example_column: str, error_prefix: str
) -> None:
    """Evaluate the rules eagerly, and raise an error listing any violated rules with their examples."""
    failed_rules = sorted(
        check_rules(df, rules, example_column).filter("violations > 0").collect()
    )
    if failed_rules:
        raise DataQualityError(
            f"{error_prefix}: "
            + "; ".join(format_violation(*row) for row in failed_rules)
        )


def format_violation(rule: str, violations: int, examples: list[str]) -> str:
    """Format a `check_rules` report row as a message."""
    return f"{rule} is broken {violations} time(s), as by {', '.join(examples) or 'rows without a name'}"


def enforce_rules(df: DataFrame, rules: Rules, example_column: str) -> DataFrame:
    """Add a lazy assertion that fails any job reading an invalid row, reporting the rule and `example_column` value.

    Valid rows pass through unchanged. The check needs no extra scan and fails on the first violation.
    """
    example = F.coalesce(
        quoted_col(example_column).cast("string"), F.lit("a row without a name")
    )
    failed_rule = F.coalesce(
        *(F.when(count.cast("bigint") > 0, name) for name, count in rules.items())
    )
    # spark_partition_id is nondeterministic, so later filters can't be pushed below this one and hide violations.
    is_valid = F.when(failed_rule.isNull(), F.spark_partition_id() >= 0)
    return df.filter(
        is_valid.otherwise(
            F.raise_error(F.format_string(_GUARD_MESSAGE, failed_rule, example))
        )
    )


@contextmanager
def translate_rule_errors() -> Iterator[None]:
    """Re-raise job failures caused by `enforce_rules` within the block as `DataQualityError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if not (
            match := re.search(_GUARD_MESSAGE % (r"\w+", ".*?"), str(error), re.DOTALL)
        ):
            raise
        raise DataQualityError(match[0][2:-2]) from error
