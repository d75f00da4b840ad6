"""Validate a study's files, calls, regions, samples, cells and vectors, and produce a single report.

Each large table is scanned once, and all subjects are validated concurrently.
"""

import logging
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import DataQualityError
from cytobin.functions.calls import CALL_RULES
from cytobin.operators.annotations import validate_sample_sheet
from cytobin.operators.counts import assign_to_regions, flag_call_violations
from cytobin.operators.coverage_files import coverage_file_reasons
from cytobin.operators.embeddings import validate_vectors
from cytobin.operators.regions import Regions, index_regions
from cytobin.operators.rules import (
    Rules,
    check_rules,
    format_violation,
    rules_from_status_column,
)
from cytobin.operators.site_files import judge_site_files
from cytobin.plans.annotations import count_cells_per_label, load_annotator
from cytobin.plans.count_matrix import CountMatrix
from cytobin.plans.latent import TRAINING_FAULTS, with_training_faults
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.lineage import materialize
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

REPORT_SCHEMA = "subject string, rule string, violations bigint, examples array<string>"

SITE_FILE_RULES = ("short_lines", "non_integer", "bad_values")
COVERAGE_FILE_RULES = (
    "no_sample",
    "duplicate_cell",
    "short_line",
    "bad_number",
    "repeated_coordinate",
)
REGION_RULES = ("unparseable", "bad_interval", "unaligned", "too_wide", "duplicate")
SAMPLE_RULES = ("empty_id", "duplicate", "bad_condition")
VECTOR_RULES = ("missing", "wrong_length", "not_finite")

# Maps each subject to the table to validate, its rules, and the column that supplies example values.
ValidationTargets = dict[str, tuple[DataFrame, Rules, str]]


def _build_file_targets(
    study: Study, regions: Regions, settings: Settings
) -> ValidationTargets:
    targets = {}
    if (lines := study.optional("site_lines")) is not None:
        files = judge_site_files(lines, regions, settings.counts.context)
        targets["site_file"] = (
            files,
            {name: F.col(name) for name in SITE_FILE_RULES},
            "file_path",
        )
    if (lines := study.optional("coverage_lines")) is not None:
        targets["coverage_file"] = (
            coverage_file_reasons(lines),
            rules_from_status_column("reason", *COVERAGE_FILE_RULES),
            "file_path",
        )
    return targets


def _build_call_targets(
    study: Study, regions: Regions, cells: DataFrame, settings: Settings
) -> ValidationTargets:
    """Build the targets for invalid calls and cells without counts from a single aggregation by cell and rule."""
    if (calls := study.optional("site_calls")) is None:
        return {}
    flagged_calls = assign_to_regions(
        flag_call_violations(calls, regions.chromosomes(), settings.counts.context),
        regions,
        "left",
    )
    has_coverage = F.expr(
        "bool_or(rule IS NULL AND cov > 0 AND feature_index IS NOT NULL) AS covers"
    )
    call_counts = materialize(
        flagged_calls.groupBy("cell_id", "rule").agg(
            F.expr("count(*) AS calls"), has_coverage
        )
    )
    covered_cells = call_counts.filter("covers").selectExpr(
        "cell_id AS match_id", "1 AS covered_regions"
    )
    cell_coverage = (
        cells.drop("covered_regions")
        .join(covered_cells, "match_id", "left")
        .fillna(0, ["covered_regions"])
    )
    flagged_cells = with_training_faults(
        cell_coverage, settings.model.batch_column, settings.keys
    )
    return {
        "call": (
            call_counts,
            {
                name: F.when(F.col("rule") == name, F.col("calls"))
                for name in CALL_RULES
            },
            "cell_id",
        ),
        "cell": (
            flagged_cells,
            rules_from_status_column("fault", *TRAINING_FAULTS),
            "cell_id",
        ),
    }


def _build_sample_targets(study: Study, settings: Settings) -> ValidationTargets:
    if (sheet := study.optional("sample_sheet")) is None:
        return {}
    conditions = settings.keys.allowed_conditions
    samples = materialize(validate_sample_sheet(sheet, conditions))
    expected_counts = {
        "condition": conditions,
        "expected": pa.array(map(settings.design.samples_of, conditions), pa.int64()),
    }
    actual_counts = samples.groupBy("condition").count()
    design = study.spark.createDataFrame(pa.table(expected_counts)).join(
        actual_counts, "condition", "left"
    )
    return {
        "sample": (
            samples,
            rules_from_status_column("status", *SAMPLE_RULES),
            "sample_id",
        ),
        "design": (
            design,
            {"sample_numbers": F.expr("coalesce(count, 0) != expected")},
            "condition",
        ),
    }


def _build_vector_targets(study: Study, settings: Settings) -> ValidationTargets:
    if (cells := study.optional("cell_embeddings")) is None:
        return {}
    lengths = {
        "latent": settings.model.latent_size,
        "uncorrected": settings.scores.components,
    }
    lengths = {
        name: length for name, length in lengths.items() if name in cells.columns
    }
    if not lengths:
        return {}
    statuses = materialize(
        validate_vectors(cells, lengths).select(
            "cell_id", *(f"{name}_status" for name in lengths)
        )
    )
    return {
        name: (
            statuses,
            rules_from_status_column(f"{name}_status", *VECTOR_RULES),
            "cell_id",
        )
        for name in lengths
    }


def _build_matrix_targets(folder: Folder) -> ValidationTargets:
    """Build targets that check stored rows against the cell table, and cell and region counts against the summary."""
    matrix = CountMatrix.open(folder)
    summary = (folder / "matrix").latest().read_json("summary.json")
    counts_in_range = "zip_with(mc, cov, (m, c) -> coalesce(m >= 0 AND m <= c, false))"
    row_rules = {
        "missing_layer": "indices IS NULL OR mc IS NULL OR cov IS NULL",
        "unequal_lists": "array_size(indices) != array_size(mc) OR array_size(mc) != array_size(cov)",
        "impossible_counts": f"array_size(mc) = array_size(cov) AND array_contains({counts_in_range}, false)",
        "unknown_region": f"exists(indices, i -> i IS NULL OR i < 0 OR i >= {matrix.features})",
        "unordered_regions": "array_contains(transform(indices, (i, place) -> i <= get(indices, place - 1)), true)",
    }
    flags = (f"{predicate} AS {name}" for name, predicate in row_rules.items())
    violation_counts = (F.count_if(name).alias(name) for name in row_rules)
    row_stats = (
        matrix.layers.selectExpr("cell_index", "cell_id AS stored_id", *flags)
        .groupBy("cell_index")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("min(stored_id) AS stored_id"),
            *violation_counts,
        )
    )
    joined = row_stats.join(
        matrix.cells.selectExpr("cell_index", "cell_id AS listed_id"),
        "cell_index",
        "full",
    )
    rules = {
        "missing_row": F.expr("rows IS NULL"),
        "repeated_row": F.expr("rows - 1"),
        "wrong_cell": F.expr("rows IS NOT NULL AND NOT stored_id <=> listed_id"),
        **{name: F.col(name) for name in row_rules},
    }
    shape_checks = [
        table.selectExpr(f"'{name}' AS side", f"count(*) != {summary[name]} AS differs")
        for name, table in (("cells", matrix.cells), ("features", matrix.regions))
    ]
    return {
        "matrix": (
            shape_checks[0].union(shape_checks[1]),
            {"wrong_shape": F.col("differs")},
            "side",
        ),
        "matrix_row": (
            joined.withColumn("cell_id", F.coalesce("listed_id", "stored_id")),
            rules,
            "cell_id",
        ),
    }


def _validate_target(
    subject: str, table: DataFrame, rules: Rules, example: str
) -> list[dict]:
    results_by_rule = {
        row.rule: row.asDict() for row in check_rules(table, rules, example).collect()
    }
    return [{"subject": subject, **results_by_rule[rule]} for rule in rules]


def check_study(
    study: Study, out: Folder, settings: Settings = DEFAULTS, matrix: str | None = None
) -> DataFrame:
    """Validate all of a study's tables and publish a report with each rule's violation count and examples.

    Returns one row per `subject` and `rule`, including rules that pass. `report.json` contains these rows and the
    selected cells' counts per cell type and condition. Subjects whose table is missing are skipped. If `matrix` is
    the output folder of a matrix build, its shape, layers and rows are also validated. Strict mode raises
    `DataQualityError` for the first failed rule, after the report is published.
    """
    spark = study.spark
    lenient_settings = replace(settings, strict=False)
    regions, cells = run_concurrently(
        spark,
        lambda: index_regions(study["retained_regions"], settings.counts.bin_size),
        lambda: materialize(
            load_annotator(study, lenient_settings).annotate(study["selected_cells"])
        ),
    )
    target_groups = run_concurrently(
        spark,
        partial(_build_file_targets, study, regions, settings),
        lambda: {
            "region": (
                regions.parsed,
                rules_from_status_column("status", *REGION_RULES),
                "feature",
            )
        },
        partial(_build_call_targets, study, regions, cells, settings),
        partial(_build_sample_targets, study, settings),
        partial(_build_vector_targets, study, settings),
        lambda: _build_matrix_targets(Folder(spark, matrix)) if matrix else {},
    )
    checks = (
        partial(_validate_target, subject, *target)
        for targets in target_groups
        for subject, target in targets.items()
    )
    cell_counts, *check_results = run_concurrently(
        spark, partial(count_cells_per_label, cells), *checks
    )
    rows = [row for subject_rows in check_results for row in subject_rows]
    failed_rules = [row for row in rows if row["violations"]]
    with out.publish() as result:
        result.write_json(
            "report.json",
            {
                "broken_rules": len(failed_rules),
                "rules": rows,
                "selected_cells": cell_counts,
            },
        )
    report_path = (result / "report.json").path
    if failed_rules:
        subject, *violation = failed_rules[0].values()
        message = f"{len(failed_rules)} rules are broken, see {report_path}; for {subject}, {format_violation(*violation)}"
        if settings.strict:
            raise DataQualityError(message)
        log.warning("%s", message)
    report = spark.read.json(
        report_path, f"rules array<struct<{REPORT_SCHEMA}>>", multiLine=True
    )
    return report.selectExpr("inline(rules)")
