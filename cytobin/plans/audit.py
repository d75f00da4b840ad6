"""Audit a study's metadata tables before running expensive jobs."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import MAX_EXAMPLES, DataQualityError
from cytobin.operators.annotations import validate_sample_sheet, standardize_annotations
from cytobin.operators.catalogs import get_staged_site_files
from cytobin.operators.regions import index_regions
from cytobin.plans.annotations import count_cells_per_label, load_annotator
from cytobin.plans.whitelist import load_whitelist
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.keys import repeated_keys
from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "cells bigint, regions bigint, missing_files bigint, missing_examples array<string>, extra_files bigint, "
    "extra_examples array<string>, unknown_sample_cells bigint, unknown_condition_cells bigint, "
    "absent_samples array<string>, dense_gib double, failures array<string>"
)


def _find_duplicate_annotations(study: Study) -> DataFrame:
    return repeated_keys(
        standardize_annotations(study["cell_annotations"]).select("match_id").dropna(),
        "match_id",
    )


def find_duplicate_keys(study: Study, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the keys that violate a uniqueness constraint, as `source`, `key_text` and `occurrences`."""
    duplicate_regions = index_regions(
        study["retained_regions"], settings.counts.bin_size
    ).parsed.filter("status = 'duplicate'")
    whitelist = load_whitelist(study, settings)
    key_counts = {
        "site_file": get_staged_site_files(
            study["file_listing"], settings.staged_folder
        ).select("cell_id", "files"),
        "annotation": _find_duplicate_annotations(study),
        "sample": validate_sample_sheet(study["sample_sheet"])
        .filter("sample_id != ''")
        .select("sample_id", "sheet_rows"),
        "region": duplicate_regions.groupBy(
            F.concat_ws(":", "chrom", "start_pos")
        ).count(),
    }
    if whitelist is not None:
        key_counts["whitelist"] = whitelist.select("cell_id", "listings")
    combined = reduce(
        DataFrame.union,
        (df.select(F.lit(source), "*") for source, df in key_counts.items()),
    )
    return combined.toDF("source", "key_text", "occurrences").filter("occurrences > 1")


def _count_subquery(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()


def _first_values_subquery(df: DataFrame, value_col: str, order_col: str) -> Column:
    first_rows = df.orderBy(order_col).limit(MAX_EXAMPLES)
    return first_rows.selectExpr(
        f"sort_array(collect_list(struct({order_col} AS place, {value_col} AS value))).value"
    ).scalar()


def _collect_findings(study: Study, settings: Settings) -> dict:
    annotator = load_annotator(study, replace(settings, strict=False))
    staged = get_staged_site_files(
        study["file_listing"], settings.staged_folder
    ).selectExpr("cell_id AS match_id", "files")
    conditions = settings.keys.allowed_conditions
    sheet_stats_df = validate_sample_sheet(study["sample_sheet"], conditions).agg(
        F.expr("count_if(status != 'ok') AS faulty_samples"),
        F.expr("count(condition) AS samples"),
        *(
            F.count_if(F.col("condition") == name).alias(f"{name.lower()}_samples")
            for name in conditions
        ),
    )
    cells, files, regions, sheet_stats = run_concurrently(
        study.spark,
        lambda: materialize_with_stats(annotator.annotate(study["selected_cells"])),
        lambda: materialize_with_stats(staged, collisions="count_if(files > 1)"),
        lambda: index_regions(study["retained_regions"], settings.counts.bin_size),
        lambda: sheet_stats_df.first().asDict(),
    )
    missing_files = cells.table.join(files.table, "match_id", "left_anti")
    extra_files = files.table.join(cells.table, "match_id", "left_anti")
    absent_samples = annotator.samples.table.join(
        cells.table.select("sample_id").distinct(), "sample_id", "left_anti"
    )
    has_annotations = study.optional("cell_annotations") is not None
    metrics = annotator.coverage(cells.table).withColumns(
        {
            "missing_files": _count_subquery(missing_files),
            "missing_examples": _first_values_subquery(
                missing_files, "cell_id", "cell_no"
            ),
            "extra_files": _count_subquery(extra_files),
            "extra_examples": _first_values_subquery(
                extra_files, "match_id", "match_id"
            ),
            "absent_samples": absent_samples.selectExpr(
                "sort_array(collect_list(sample_id))"
            ).scalar(),
            "repeated_annotations": (
                _count_subquery(_find_duplicate_annotations(study))
                if has_annotations
                else F.lit(0)
            ),
        }
    )
    totals, label_counts = run_concurrently(
        study.spark, metrics.first, lambda: count_cells_per_label(cells.table)
    )
    return {
        "cells": cells.rows,
        "regions": regions.count,
        "rejected_regions": regions.measured.rows - regions.count,
        "dense_gib": round(cells.rows * regions.count * 4 / 2**30, 2),
        "sample_sheet": {
            **sheet_stats,
            "unmet_expectations": settings.design.unmet(sheet_stats, conditions),
        },
        "colliding_site_files": files.totals["collisions"],
        **totals.asDict(),
        "selected_cells": label_counts,
    }


def audit_inputs(study: Study, out: Folder, settings: Settings = DEFAULTS) -> DataFrame:
    """Write `audit.json` and return its summary metrics as a single row.

    The report lists all failed checks. Strict mode raises for the first failure, after the report is published.
    """
    findings = _collect_findings(study, settings)
    checks = {
        "sample_sheet": findings["sample_sheet"]["faulty_samples"]
        or findings["sample_sheet"]["unmet_expectations"],
        "regions": findings["rejected_regions"],
        "duplicates": findings["repeated_annotations"]
        or findings["colliding_site_files"],
        "missing": findings["missing_files"],
        "extra": findings["extra_files"],
        "unknown": findings["unknown_sample_cells"]
        or findings["unknown_condition_cells"],
        "absent": findings["absent_samples"],
        "cell_count": settings.design.unmet({"cells": findings["cells"]}),
    }
    failures = [name for name, failed in checks.items() if failed]
    with out.publish() as version:
        version.write_json("audit.json", {"failures": failures, **findings})
    report_path = (version / "audit.json").path
    if failures and settings.strict:
        raise DataQualityError(
            f"the input audit failed on {failures[0]}; see {report_path}"
        )
    if failures:
        log.warning(
            "the input audit failed on %s; see %s", ", ".join(failures), report_path
        )
    return study.spark.read.json(report_path, schema=AUDIT_SCHEMA, multiLine=True)
