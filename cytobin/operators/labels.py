"""Cell type labels as targets for supervised layouts and classifiers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.errors import DataQualityError
from cytobin.functions.text import (
    TRUE_WORDS_AND_INITIALS,
    is_one_of,
    quoted_col,
    trim_whitespace,
)
from cytobin.operators.annotations import is_excluded
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import materialize
from cytobin.sources.delimited import require_columns

log = logging.getLogger(__name__)

# Lowercase values treated as a missing label.
MISSING_LABEL_VALUES = ("", "unknown", "unannotated", "nan")
UNLABELLED_CODE = -1


def with_labels(annotated: DataFrame, column: str = "cell_type") -> DataFrame:
    """Add `excluded` and `label`. The label is the trimmed `column`, or null for unannotated and excluded cells."""
    require_columns(annotated, "the cell table", column)
    label = trim_whitespace(quoted_col(column).cast("string"))
    flagged = annotated.withColumn(
        "excluded", is_excluded(annotated, TRUE_WORDS_AND_INITIALS)
    )
    return flagged.withColumn(
        "label",
        F.when(
            ~(F.col("excluded") | is_one_of(F.lower(label), MISSING_LABEL_VALUES)),
            label,
        ),
    )


def encode_labels(labelled: DataFrame, strict: bool = False) -> DataFrame:
    """Add `label_code`, the label's 0-based index in sorted order; unlabelled cells get -1.

    Supervision requires at least two distinct labels. With fewer, log a warning, or raise in `strict` mode.
    """
    cells = materialize(labelled)
    label_codes = add_row_index(
        cells.select("label").dropna().distinct(), ["label"], "label_code"
    )
    if label_codes.rows < 2:
        message = (
            f"at least two labels are needed, but the cells have {label_codes.rows}"
        )
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return cells.join(label_codes.lookup(), "label", "left").select(
        *map(quoted_col, cells.columns),
        F.expr(f"int(coalesce(label_code, {UNLABELLED_CODE})) AS label_code"),
    )
