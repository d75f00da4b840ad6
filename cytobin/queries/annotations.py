"""Queries on cell annotations: sample, condition and cell type."""

from pyspark.sql import DataFrame, SparkSession

from cytobin.operators import tabulations
from cytobin.operators.annotations import (
    EXCLUSION_FLAG,
    LABEL_COLUMNS,
    validate_sample_sheet,
)
from cytobin.operators.labels import encode_labels, with_labels
from cytobin.plans.annotations import (
    clean_annotation_table,
    load_annotator,
    refresh_embedding,
    write_sample_by_condition,
)
from cytobin.sources.folders import create_scratch_folder
from cytobin.sources.study import Study


def label_cells(study: Study, cells: DataFrame) -> DataFrame:
    """Return the given cells with their current annotations and `label`, ignoring stored labels."""
    return with_labels(load_annotator(study).annotate(cells.select("cell_id")))


def sample_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sample sheet with a validation status per sample."""
    return validate_sample_sheet(Study(spark, data_dir)["sample_sheet"])


def clean_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unambiguous annotation rows with canonical ids and standardized column names."""
    return clean_annotation_table(
        Study(spark, data_dir), create_scratch_folder(spark, "annotations")
    )


def annotate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every selected cell with its sample, condition, cell type and other annotations."""
    study = Study(spark, data_dir)
    return load_annotator(study).annotate(study["selected_cells"].select("cell_id"))


def annotation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well the annotation table and sample sheet cover the selected cells."""
    study = Study(spark, data_dir)
    annotator = load_annotator(study)
    return annotator.coverage(annotator.annotate(study["selected_cells"]))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected cells by sample, by condition and by cell type."""
    return tabulations.count_labels(annotate_cells(spark, data_dir))


def sample_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate samples and conditions, flagging where correcting for sample could remove the condition effect."""
    with create_scratch_folder(spark, "samples").publish() as result:
        return write_sample_by_condition(annotate_cells(spark, data_dir), result)


def cell_type_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's cell-type composition with that of the whole study."""
    return tabulations.compute_sample_composition(
        with_labels(annotate_cells(spark, data_dir))
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the embedded cells' current types as integer targets, using -1 for unannotated and excluded cells."""
    study = Study(spark, data_dir)
    return encode_labels(
        label_cells(study, study["cell_embeddings"]).select(
            "cell_id", "excluded", "label"
        )
    )


def refresh_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored embedding's labels from the current annotations and report which changed."""
    refreshed = refresh_embedding(
        Study(spark, data_dir), create_scratch_folder(spark, "refreshed")
    )
    optional_columns = [
        name
        for name in (EXCLUSION_FLAG, "technical_batch")
        if name in refreshed.columns
    ]
    return refreshed.select(
        "cell_id", "matched", *LABEL_COLUMNS, *optional_columns, "changed"
    )


def annotation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cell-type changes between the stored embedding and the current annotations."""
    study = Study(spark, data_dir)
    cells = study["cell_embeddings"].selectExpr("cell_id", "cell_type AS stored_type")
    return tabulations.count_type_changes(
        load_annotator(study).annotate(cells), "stored_type", "cell_type"
    )
