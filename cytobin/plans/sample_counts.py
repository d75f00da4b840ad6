"""Publish long-format region counts partitioned by sample, and read them selectively by sample or condition.

A published version contains `counts/`, with one partition per sample, and the `samples`, `cells` and `regions`
tables. The partition key is the sample number, so sample names don't have to be valid file names. Conditions
are joined at read time rather than stored with the counts, so correcting the sample sheet requires no rewrite.

An incremental update adds a version containing only the recounted samples. These get new sample numbers, and
since `samples` lists only current numbers, their superseded partitions are never read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cytobin.config import CONDITIONS, DEFAULTS, Settings
from cytobin.errors import CytobinError, DataQualityError, StoreConflictError
from cytobin.functions.calls import CALL_RULES
from cytobin.operators.annotations import validate_sample_sheet
from cytobin.operators.counts import count_regions, flag_call_violations
from cytobin.operators.rules import (
    enforce_rules,
    rules_from_status_column,
    translate_rule_errors,
    assert_rules,
)
from cytobin.plans.annotations import load_annotator
from cytobin.plans.count_matrix import Axes, build_region_manifest
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

# Group name for samples that have none of the allowed conditions in the sample sheet.
OTHER_SAMPLE = "other"

COUNTS_SCHEMA = "cell_id string, feature_index bigint, mc bigint, cov bigint, sites bigint, sample_no bigint"
SAMPLES_SCHEMA = "sample_id string, sample_no bigint"

# Control totals that work on both individual entries and pre-aggregated rows.
_TOTAL_EXPRS = {
    **{name: f"coalesce(sum({name}), 0)" for name in ("entries", "mc", "cov", "sites")},
    "checksum": "coalesce(bit_xor(checksum), 0)",
}


@dataclass(frozen=True)
class SampleCounts:
    """Reader for published counts, whose `parts` are a full version followed by its incremental updates.

    Every read returns `sample_id`, `cell_id`, `feature_index`, `feature`, `mc`, `cov` and `sites`.
    """

    parts: Sequence[Folder]

    @classmethod
    def open(cls, out: Folder) -> "SampleCounts":
        """Open the current counts in an output folder."""
        return cls(out.parts() or [out.latest()])

    @property
    def folder(self) -> Folder:
        """The part with the current `samples`, `cells`, `regions` and `summary.json`."""
        return self.parts[-1]

    @cached_property
    def samples(self) -> DataFrame:
        """The current mapping from `sample_id` to `sample_no`."""
        return self.folder.read("samples", SAMPLES_SCHEMA)

    def of_samples(self, *sample_ids: str) -> DataFrame:
        """Return the counts for the given sample IDs, matched exactly. Unknown IDs are ignored."""
        return self._read(
            materialize_with_stats(self.samples), F.col("sample_id").isin([*sample_ids])
        )

    def by_condition(
        self, sample_sheet: DataFrame, conditions: Sequence[str] = CONDITIONS
    ) -> dict[str, DataFrame]:
        """Return the counts of the sheet's valid samples by condition, with all others under `OTHER_SAMPLE`."""
        sample_conditions = validate_sample_sheet(sample_sheet, conditions).select(
            "sample_id", "condition"
        )
        samples = materialize_with_stats(
            self.samples.join(sample_conditions, "sample_id", "left").fillna(
                OTHER_SAMPLE
            )
        )
        return {
            name: self._read(samples, F.col("condition") == name)
            for name in (*conditions, OTHER_SAMPLE)
        }

    def verify(self) -> None:
        """Read back every part, and raise if its shape, totals or entries don't match its summary."""
        for part in self.parts:
            _verify_part(part)

    @cached_property
    def _stored(self) -> DataFrame:
        return reduce(
            DataFrame.union, (part.read("counts", COUNTS_SCHEMA) for part in self.parts)
        )

    @cached_property
    def _features(self) -> MaterializedTable:
        return materialize_with_stats(
            self.folder.read("regions", "feature_index bigint, feature string")
        )

    def _read(self, samples: MaterializedTable, predicate: Column) -> DataFrame:
        """Read the counts of samples matching `predicate`; dynamic partition pruning skips all other samples."""
        selected = samples.lookup(
            samples.table.filter(predicate).select("sample_no", "sample_id")
        )
        joined = self._stored.join(selected, "sample_no").join(
            self._features.lookup(), "feature_index"
        )
        return joined.select(
            "sample_id", "cell_id", "feature_index", "feature", "mc", "cov", "sites"
        )


def publish_counts(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> SampleCounts:
    """Publish the selected cells' long-format counts, partitioned by sample, with the cell and region tables.

    Selected cells are deduplicated and written under their annotated sample, which may be `Unknown`. The version
    becomes visible only after it has been read back and verified. Strict mode fails on the first invalid call.
    """
    return _publish_sample_counts(study, out, settings, None, ())


def update_counts(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    recount: Sequence[str] = (),
) -> SampleCounts:
    """Incrementally update published counts without rewriting the partitions of unaffected samples.

    A sample is recounted if it is new, has gained or lost a cell, or is listed in `recount` because its calls
    have changed. Raises `StoreConflictError` if the published regions, context or bin size differ.
    """
    return _publish_sample_counts(study, out, settings, SampleCounts.open(out), recount)


def export_condition(
    study: Study, out: Folder, settings: Settings, counts: str, condition: str
) -> DataFrame:
    """Export one condition from the counts published at the path `counts`, using the current sample sheet."""
    store = SampleCounts.open(Folder(study.spark, counts))
    counts_by_condition = store.by_condition(
        study["sample_sheet"], settings.keys.allowed_conditions
    )
    if condition not in counts_by_condition:
        raise CytobinError(
            f"choose a condition from {', '.join(counts_by_condition)}, not {condition!r}"
        )
    with out.publish() as result:
        return result.write("counts", counts_by_condition[condition])


def _publish_sample_counts(
    study: Study,
    out: Folder,
    settings: Settings,
    previous: SampleCounts | None,
    recount: Sequence[str],
) -> SampleCounts:
    axes = Axes.of(study, settings)
    cells, manifest = run_concurrently(
        study.spark,
        lambda: materialize(load_annotator(study, settings).annotate(axes.cells.table)),
        lambda: build_region_manifest(axes.regions, settings.counts.context),
    )
    sample_cells = cells.select("sample_id", F.expr("match_id AS cell_id")).distinct()
    unaffected, offset = out.read_all([], SAMPLES_SCHEMA), 0
    if previous:
        summary = previous.folder.read_json("summary.json")
        if mismatches := [
            name for name, value in manifest.items() if summary[name] != value
        ]:
            raise StoreConflictError(
                f"the counts in {out.path} differ in {', '.join(mismatches)}; publish them anew"
            )
        unaffected, offset = (
            _find_unaffected_samples(previous, sample_cells, recount),
            summary["next_sample_no"],
        )
    pending = (
        sample_cells.select("sample_id")
        .distinct()
        .join(unaffected, "sample_id", "left_anti")
    )
    indexed = add_row_index(pending, ["sample_id"], "place")
    sample_keys = indexed.table.selectExpr(
        "sample_id", f"place + {offset} AS sample_no"
    )
    counts = _count_cells(
        study,
        axes,
        materialize_with_stats(
            sample_cells.join(indexed.lookup(sample_keys), "sample_id")
        ),
        settings,
    )

    # Range partitioning splits a large sample, or even a large cell, across tasks with only a few files per sample.
    sort_keys = ("sample_no", "cell_id", "feature_index")
    observation = Observation()
    observed = _to_checksum_entries(counts.repartitionByRange(*sort_keys)).observe(
        observation, *_build_agg_columns(_TOTAL_EXPRS)
    )
    sorted_counts = observed.select(counts.columns).sortWithinPartitions(*sort_keys)
    with out.publish(addition=previous is not None) as version, translate_rule_errors():
        *_, num_samples = run_concurrently(
            study.spark,
            lambda: version.write("counts", sorted_counts, ["sample_no"]),
            lambda: version.write_all(
                {
                    "samples": unaffected.union(sample_keys),
                    "cells": cells,
                    "regions": axes.regions.valid,
                }
            ),
            cells.select("sample_id").distinct().count,
        )
        shape = {"samples": num_samples, "cells": axes.cells.rows, **manifest}
        progress = {
            "samples_counted": indexed.rows,
            "next_sample_no": offset + indexed.rows,
        }
        version.write_json(
            "summary.json", {**shape, **progress, "totals": observation.get}
        )
        _verify_part(version)
    return SampleCounts.open(out)


def _find_unaffected_samples(
    previous: SampleCounts, sample_cells: DataFrame, recount: Sequence[str]
) -> DataFrame:
    stored_cells = previous.folder.read(
        "cells", "sample_id string, match_id string"
    ).distinct()
    changed_cells = (
        sample_cells.union(stored_cells)
        .groupBy("sample_id", "cell_id")
        .count()
        .filter("count = 1")
    )
    candidates = previous.samples.filter(~F.col("sample_id").isin([*recount]))
    return materialize(
        candidates.join(
            changed_cells.select("sample_id").distinct(), "sample_id", "left_anti"
        )
    )


def _count_cells(
    study: Study, axes: Axes, assignments: MaterializedTable, settings: Settings
) -> DataFrame:
    """Compute region counts for the cells in `assignments`, and attach each cell's `sample_no`."""
    context = settings.counts.context
    calls = study["site_calls"]
    cells = assignments.table.select("cell_id", "sample_no")
    if assignments.is_small or settings.strict:
        calls = calls.join(assignments.lookup(cells), "cell_id", "left_semi")
    if settings.strict:
        flagged_calls = flag_call_violations(calls, axes.regions.chromosomes(), context)
        calls = enforce_rules(
            flagged_calls, rules_from_status_column("rule", *CALL_RULES), "cell_id"
        )
    return count_regions(calls, axes.regions, context=context).join(
        assignments.lookup(cells), "cell_id"
    )


def _verify_part(part: Folder) -> None:
    summary = part.read_json("summary.json")
    violations = {
        "missing_layer": "mc IS NULL OR cov IS NULL",
        "impossible_counts": "NOT (mc BETWEEN 0 AND cov AND cov > 0 AND sites > 0)",
        "unknown_region": f"NOT coalesce(feature_index BETWEEN 0 AND {summary['features'] - 1}, false)",
    }
    agg_exprs = _TOTAL_EXPRS | {
        name: f"count_if({predicate})" for name, predicate in violations.items()
    }
    by_cell = (
        _to_checksum_entries(part.read("counts", COUNTS_SCHEMA))
        .groupBy("cell_id")
        .agg(*_build_agg_columns(agg_exprs))
    )
    dimension_tables = {"samples": "samples", "cells": "cells", "features": "regions"}
    cell_stats, *row_counts = run_concurrently(
        part.spark,
        lambda: materialize_with_stats(by_cell, **_TOTAL_EXPRS),
        *(
            lambda table=table: part.read(table).count()
            for table in dimension_tables.values()
        ),
    )
    assert_rules(
        cell_stats.table,
        {name: F.col(name) for name in violations},
        "cell_id",
        f"in {part.path}",
    )
    actual = cell_stats.totals | dict(zip(dimension_tables, row_counts))
    expected = summary | summary["totals"]
    if mismatches := [
        name for name, value in actual.items() if value != expected[name]
    ]:
        raise DataQualityError(
            f"{part.path} differs from its summary in {', '.join(mismatches)}"
        )


def _to_checksum_entries(counts: DataFrame) -> DataFrame:
    """Add `entries` and a row `checksum` that also detects an entry moving to another cell, region or sample."""
    return counts.selectExpr(
        "*",
        "1 AS entries",
        "xxhash64(sample_no, cell_id, feature_index, mc, cov) AS checksum",
    )


def _build_agg_columns(agg_exprs: dict[str, str]) -> list[Column]:
    return [F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()]
