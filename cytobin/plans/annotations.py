"""Jobs that clean the annotation table and refresh the labels of stored embeddings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, CellKeys, Settings
from cytobin.errors import raise_if_any
from cytobin.operators.annotations import (
    LABEL_COLUMNS,
    Annotator,
    get_accepted_annotations,
    validate_sample_sheet,
    get_rejected_annotations,
    standardize_annotations,
)
from cytobin.operators.tabulations import count_labels, crosstab_samples_by_condition
from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)


def load_annotator(study: Study, settings: Settings = DEFAULTS) -> Annotator:
    """Build an `Annotator` from the study's annotation table and sample sheet, both of which are optional."""

    def load_or_empty(name: str, *columns: str) -> DataFrame:
        df = study.optional(name)
        if df is None:
            log.info("annotating without %s, which the study doesn't have", name)
            return study.spark.range(0).selectExpr(
                *(f"'' AS {column}" for column in columns)
            )
        return df

    annotations = get_accepted_annotations(
        standardize_annotations(load_or_empty("cell_annotations", "cell_id")),
        settings.strict,
    )
    sheet = validate_sample_sheet(
        load_or_empty("sample_sheet", "sample_id", "condition"),
        settings.keys.allowed_conditions,
    )
    if settings.strict:
        raise_if_any(
            sheet.filter("status != 'ok'").select("status", "sample_id"),
            "the sample sheet has faulty rows",
        )
    samples = materialize_with_stats(
        sheet.filter("status = 'ok'").select("sample_id", "condition")
    )
    return Annotator(annotations, samples, settings.sample_pattern)


def clean_annotation_table(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the accepted annotations, and quarantine rejected rows with their rejection reason."""
    standardized = standardize_annotations(study["cell_annotations"])
    tables = {
        "annotations": get_accepted_annotations(standardized, settings.strict),
        "quarantine": get_rejected_annotations(standardized),
    }
    with out.publish() as folder:
        written = folder.write_all(tables)
    return written["annotations"]


def count_cells_per_label(annotated: DataFrame) -> dict[str, dict[str, int]]:
    """Return cell counts per `cell_type` and per `condition` for reporting."""
    counts = {"cell_type": {}, "condition": {}}
    for row in sorted(count_labels(annotated, list(counts)).drop("share").collect()):
        counts[row.attribute][row.category] = row.cells
    return counts


def write_sample_by_condition(
    annotated: DataFrame, folder: Folder, keys: CellKeys = DEFAULTS.keys
) -> DataFrame:
    """Write the sample-by-condition table, and warn if samples and conditions are fully confounded."""
    crosstab = materialize_with_stats(
        crosstab_samples_by_condition(annotated, keys),
        confounded="bool_and(single_condition)",
    )
    if crosstab.totals["confounded"]:
        log.warning(
            "every sample has a single condition, so correcting for samples may erase the condition effect"
        )
    folder.write("sample_by_condition.csv", crosstab.table)
    return crosstab.table


def refresh_embedding(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a copy of the embedding table with the current labels, leaving vectors and coordinates unchanged.

    Stored labels are never used as a fallback. `changed` flags cells whose labels differ from the stored ones.
    """
    cells = study["cell_embeddings"].drop("changed")
    stored_labels = [
        F.col(name) if name in cells.columns else F.lit(None) for name in LABEL_COLUMNS
    ]
    refreshed = (
        load_annotator(study, settings)
        .annotate(
            cells.withColumn("_stored", F.array(*stored_labels).cast("array<string>"))
        )
        .withColumn("changed", F.col("_stored") != F.array(*LABEL_COLUMNS))
        .drop("_stored")
    )
    with out.publish() as folder:
        written = folder.write("embedding", refreshed)
        summary = written.selectExpr(
            "count_if(matched) AS matched_cells",
            "count_if(NOT matched) AS unmatched_cells",
            "count_if(changed) AS changed_cells",
        )
        folder.write_json("summary.json", summary.first().asDict())
    return written
