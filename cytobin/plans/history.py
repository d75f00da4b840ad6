"""Pivot training metrics into one row per epoch and find each metric's best epoch."""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.errors import DataQualityError
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import MaterializedTable, materialize
from cytobin.sources.delimited import read_delimited, require_columns, write_delimited
from cytobin.sources.folders import Folder

# Each metric becomes a column, so stay below the column limit of Spark's CSV reader.
MAX_METRICS = 20_000

_SUMMARY_FIELDS = ("records", "first", "last", "best", "best_epoch")


def clean_records(records: DataFrame) -> DataFrame:
    """Return one `value` per `epoch` and `metric`, dropping nulls and averaging duplicates (e.g. across workers)."""
    require_columns(records, "the history", "epoch", "metric", "value")
    typed = records.selectExpr(
        "bigint(epoch) AS epoch", "string(metric) AS metric", "double(value) AS value"
    )
    non_null = typed.filter(
        "epoch IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL"
    )
    return non_null.groupBy("epoch", "metric").agg(F.expr("avg(value) AS value"))


def summarize_metrics(
    records: DataFrame, maximized: Sequence[str] = ()
) -> MaterializedTable:
    """Return each metric's record count and first, last and best values, indexed in name order by `metric_no`.

    The best value is the minimum, or the maximum for `maximized` metrics, and `best_epoch` is the earliest epoch
    with that value. NaN (e.g. after training diverges) ranks worse than any number.
    """
    cost = F.when(F.col("metric").isin([*maximized]), -F.col("value")).otherwise(
        F.col("value")
    )
    metrics = records.groupBy("metric").agg(
        F.expr("count(*) AS records"),
        F.expr("min_by(value, epoch) AS first"),
        F.expr("max_by(value, epoch) AS last"),
        F.min(F.struct(cost, "epoch", "value")).alias("best"),
    )
    flattened = metrics.selectExpr(
        "* EXCEPT (best)", "best.value AS best", "best.epoch AS best_epoch"
    )
    return add_row_index(flattened, ["metric"], "metric_no")


def column_names(metrics: Iterable[str]) -> list[str]:
    """Return the metric names, adding a numeric suffix to any that are empty, `epoch` or duplicates (ignoring case)."""
    names, used_names = [], {"", "epoch"}
    for metric in metrics:
        candidates = itertools.chain(
            [metric], (f"{metric} ({suffix})" for suffix in itertools.count(2))
        )
        names.append(
            next(name for name in candidates if name.upper().lower() not in used_names)
        )
        used_names.add(names[-1].upper().lower())
    return names


def _to_json_value(value: float) -> float | str:
    return value if math.isfinite(value) else str(value)


def publish_history(
    records: DataFrame, out: Folder, maximized: Sequence[str] = ()
) -> DataFrame:
    """Align rows of `epoch`, `metric` and `value`, and publish them as `history.csv`, with a `summary.json`.

    The table has a line for each epoch that any metric has, and a column per metric, which is empty where that
    has no record. It is returned as read back, with a row per `epoch` and `metric`: the `metric_value`, and
    whether it is the metric's `best`. Names are compared exactly.
    """
    records = materialize(clean_records(records))
    metrics = summarize_metrics(records, maximized)
    if metrics.rows > MAX_METRICS:
        raise DataQualityError(
            f"{metrics.rows} metrics are too many; the column looks like an identifier"
        )
    metric_rows = sorted(metrics.table.collect(), key=lambda row: row.metric_no)
    names = column_names(row.metric for row in metric_rows)
    indices = list(range(metrics.rows))
    indexed = records.join(metrics.lookup(), "metric")
    wide = (
        indexed.groupBy("epoch").pivot("metric_no", indices).min("value")
        if indices
        else records.select("epoch")
    )
    schema = ", ".join(
        ["epoch bigint", *(f"metric_{index} double" for index in indices)]
    )
    with out.publish() as version:
        write_delimited(
            wide.orderBy("epoch").toDF("epoch", *names), (version / "history.csv").path
        )
        written = read_delimited(out.spark, (version / "history.csv").path, schema)
        metric_summaries = {
            row.metric: {
                "column": name,
                **{field: _to_json_value(row[field]) for field in _SUMMARY_FIELDS},
            }
            for row, name in zip(metric_rows, names)
        }
        version.write_json(
            "summary.json", {"epochs": written.count(), "metrics": metric_summaries}
        )
    values = F.array(*written.columns[1:]).cast("array<double>")
    return (
        written.select("epoch", F.posexplode(values).alias("metric_no", "metric_value"))
        .join(metrics.lookup(), "metric_no")
        .selectExpr("epoch", "metric", "metric_value", "epoch = best_epoch AS best")
    )
