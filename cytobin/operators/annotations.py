"""Annotate cells with sample, condition and cell type from the annotation table and the sample sheet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import CONDITIONS, SAMPLE_IN_CELL_ID_PATTERN, UNANNOTATED, UNKNOWN
from cytobin.errors import raise_if_any
from cytobin.functions.cell_ids import canonical_cell_id, infer_sample_id
from cytobin.functions.text import (
    TRUE_WORDS,
    is_true,
    quoted_col,
    null_if_missing,
    trim_whitespace,
)
from cytobin.scaling.keys import flag_duplicates
from cytobin.scaling.lineage import MaterializedTable
from cytobin.sources.delimited import require_columns

LABEL_COLUMNS = ("sample_id", "condition", "cell_type")
EXCLUSION_FLAG = "exclude_from_main_analysis"

# The names that annotation exports use for the standard columns, in order of preference.
COLUMN_ALIASES = {
    "sample_id": ("sample_id", "sample_name", "sample"),
    "condition": ("condition", "group_name", "group"),
    "cell_type": ("cell_type", "cell_type_integrated"),
}

# Columns derived during annotation, which are therefore never taken from an export.
_DERIVED_COLUMNS = ("cell_id", "match_id", "matched")


def validate_sample_sheet(
    sample_sheet: DataFrame, conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Validate the sample sheet and return one row per `sample_id`. `condition` is null unless `status` is `ok`."""
    require_columns(sample_sheet, "the sample sheet", "sample_id", "condition")

    def clean_column(column: str) -> Column:
        return trim_whitespace(F.coalesce(null_if_missing(column), F.lit("")))

    status = (
        F.when(F.expr("sample_id = ''"), "empty_id")
        .when(F.expr("sheet_rows > 1"), "duplicate")
        .when(F.col("condition").isin(*conditions), "ok")
        .otherwise("bad_condition")
    )
    return (
        sample_sheet.groupBy(clean_column("sample_id").alias("sample_id"))
        .agg(
            F.min(F.upper(clean_column("condition"))).alias("condition"),
            F.expr("count(*) AS sheet_rows"),
        )
        .withColumn("status", status)
        .withColumn("condition", F.expr("IF(status = 'ok', condition, NULL)"))
    )


def standardize_annotations(raw_annotations: DataFrame) -> DataFrame:
    """Return `cell_id`, the canonical `match_id` and a struct of cleaned `labels` for each exported row.

    Missing-value tokens become null. An alias is used only if the standard column is absent.
    """
    require_columns(raw_annotations, "the annotation table", "cell_id")
    source_columns = {
        column: next(
            (alias for alias in aliases if alias in raw_annotations.columns), None
        )
        for column, aliases in COLUMN_ALIASES.items()
    }
    used_columns = {*source_columns.values(), *_DERIVED_COLUMNS}
    source_columns |= {
        column: column
        for column in raw_annotations.columns
        if column not in used_columns
    }
    null_string = F.expr("string(NULL)")
    labels = {
        column: null_if_missing(source) if source else null_string
        for column, source in source_columns.items()
    }
    labels["condition"] = F.upper(labels["condition"])
    return raw_annotations.select(
        "cell_id",
        canonical_cell_id(null_if_missing("cell_id")).alias("match_id"),
        F.struct(*(label.alias(column) for column, label in labels.items())).alias(
            "labels"
        ),
    )


def get_rejected_annotations(annotations: DataFrame) -> DataFrame:
    """Return the standardized rows with a missing or duplicate id, along with the rejection `reason`."""
    return (
        flag_duplicates(annotations, "match_id")
        .filter("match_id IS NULL OR repeated")
        .selectExpr(
            "cell_id",
            "match_id",
            "labels",
            "IF(repeated, 'repeated_cell', 'missing_cell_id') AS reason",
        )
    )


def get_accepted_annotations(annotations: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row of labels per `match_id`. In `strict` mode, raise if any row is rejected.

    All rows of a duplicated cell are dropped, because there is no way to tell which is correct.
    """
    if strict:
        rejected = get_rejected_annotations(annotations).selectExpr(
            "coalesce(match_id, cell_id) AS id", "reason"
        )
        raise_if_any(rejected.distinct(), "rejected annotation rows")
    per_cell = annotations.groupBy("match_id").agg(
        F.expr("count(match_id) AS rows"), F.expr("first(labels) AS labels")
    )
    return per_cell.filter("rows = 1").select("match_id", "labels.*")


def is_excluded(
    annotated_cells: DataFrame, true_values: tuple[str, ...] = TRUE_WORDS
) -> Column:
    """Return whether each cell is flagged for exclusion, or false if the flag column is absent."""
    return (
        is_true(EXCLUSION_FLAG, true_values)
        if EXCLUSION_FLAG in annotated_cells.columns
        else F.lit(False)
    )


@dataclass(frozen=True)
class Annotator:
    """Annotates cells using the current accepted `annotations` and the sample sheet's valid `samples`."""

    annotations: DataFrame
    samples: MaterializedTable
    sample_pattern: str = SAMPLE_IN_CELL_ID_PATTERN

    def annotate(self, cells: DataFrame) -> DataFrame:
        """Add `match_id`, `matched` and all annotation columns, replacing string columns of the same name.

        No cell is dropped and no label is null. The annotated sample takes precedence over the one inferred
        from the cell id. The condition comes from the sample sheet entry for that sample, falling back to the
        annotation and then to the sample sheet entry for the inferred sample.
        """
        # An export may repeat coordinates or numbers as strings, so the cells' own typed columns take precedence.
        reserved = {
            "match_id",
            *LABEL_COLUMNS,
            *(name.lower() for name, dtype in cells.dtypes if dtype != "string"),
        }
        extra_columns = [
            name
            for name in self.annotations.columns
            if name.lower() not in reserved - {EXCLUSION_FLAG}
        ]
        replaced_columns = {*_DERIVED_COLUMNS, *LABEL_COLUMNS, *extra_columns}
        passthrough_columns = [
            name for name in cells.columns if name not in replaced_columns
        ]
        annotation_lookup = self.annotations.select(
            "match_id", F.struct("*").alias("_found")
        )
        sample_lookup = self.samples.lookup().selectExpr(
            "sample_id", "condition AS _sample_condition"
        )
        inferred_lookup = self.samples.lookup().selectExpr(
            "sample_id AS _inferred", "condition AS _inferred_condition"
        )
        return (
            cells.select(
                "cell_id",
                canonical_cell_id("cell_id").alias("match_id"),
                *map(quoted_col, passthrough_columns),
            )
            .join(annotation_lookup, "match_id", "left")
            .withColumn("_inferred", infer_sample_id("match_id", self.sample_pattern))
            .withColumn("sample_id", F.expr("coalesce(_found.sample_id, _inferred)"))
            .join(sample_lookup, "sample_id", "left")
            .join(inferred_lookup, "_inferred", "left")
            .select(
                "cell_id",
                "match_id",
                F.expr("_found IS NOT NULL AS matched"),
                "sample_id",
                F.expr(
                    f"coalesce(_sample_condition, _found.condition, _inferred_condition, '{UNKNOWN}') AS condition"
                ),
                F.expr(f"coalesce(_found.cell_type, '{UNANNOTATED}') AS cell_type"),
                *(
                    F.coalesce(F.col("_found")[name], F.lit(UNKNOWN)).alias(name)
                    for name in extra_columns
                ),
                *map(quoted_col, passthrough_columns),
            )
        )

    def coverage(self, annotated_cells: DataFrame) -> DataFrame:
        """Return a one-row summary of how well the annotations and the sample sheet cover the cells."""
        totals = annotated_cells.withColumn(
            "_excluded", is_excluded(annotated_cells)
        ).selectExpr(
            "count_if(matched) AS matched_cells",
            "count_if(NOT matched) AS unmatched_cells",
            "avg(double(matched)) AS match_rate",
            f"count_if(cell_type != '{UNANNOTATED}') AS typed_cells",
            "count(DISTINCT sample_id) AS samples_detected",
            f"count_if(sample_id = '{UNKNOWN}') AS unknown_sample_cells",
            f"count_if(condition = '{UNKNOWN}') AS unknown_condition_cells",
            "count_if(_excluded) AS excluded_cells",
            "count_if(matched) - count_if(_excluded) AS retained_cells",
        )
        return totals.select(
            self.annotations.selectExpr("count(*)").scalar().alias("annotation_rows"),
            F.lit(self.samples.rows).cast("bigint").alias("sheet_samples"),
            "*",
        )
