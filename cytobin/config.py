"""Configuration shared by all jobs, with defaults for a ten-sample whole-genome study."""

import typing
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, is_dataclass, replace

CONDITIONS = ("IR", "NR")
UNKNOWN = "Unknown"
UNANNOTATED = "Unannotated"

# Patterns for matching a sample name and for extracting it from a canonical cell id (group 1).
SAMPLE_NAME_PATTERN = "(?:IR|NR)[0-9]{2}"
SAMPLE_IN_CELL_ID_PATTERN = f"^(?:[^_]+_)?({SAMPLE_NAME_PATTERN})_"


def _require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def _require_positive(section: object, *names: str) -> None:
    for name in names:
        if getattr(section, name) <= 0:
            raise ValueError(f"{name} must be positive")


@dataclass(frozen=True)
class StudyDesign:
    """Expected sample and cell counts for a complete study; `None` disables a check.

    `other_samples` applies to each allowed condition other than IR and NR.
    """

    samples: int | None = 10
    ir_samples: int | None = 5
    nr_samples: int | None = 5
    cells: int | None = None
    other_samples: int | None = None

    def samples_of(self, condition: str) -> int | None:
        """Return the expected number of samples for a condition."""
        return {"IR": self.ir_samples, "NR": self.nr_samples}.get(
            condition, self.other_samples
        )

    def expectations(self, conditions: Sequence[str] = CONDITIONS) -> dict[str, int]:
        """Return the expected count for each enabled check, keyed by name."""
        by_condition = {
            f"{name.lower()}_samples": self.samples_of(name) for name in conditions
        }
        totals = {"samples": self.samples, **by_condition, "cells": self.cells}
        return {name: total for name, total in totals.items() if total is not None}

    def unmet(
        self, actual: Mapping[str, int], conditions: Sequence[str] = CONDITIONS
    ) -> list[str]:
        """Return a message for each count in `actual` that differs from its expected value."""
        return [
            f"expected {expected} {name}, found {actual[name]}"
            for name, expected in self.expectations(conditions).items()
            if name in actual and actual[name] != expected
        ]


@dataclass(frozen=True)
class CellKeys:
    """Names of the sample and condition columns used in training, and the allowed conditions."""

    sample_column: str = "sample_id"
    condition_column: str = "condition"
    conditions: str = ",".join(CONDITIONS)

    def __post_init__(self) -> None:
        if not self.allowed_conditions:
            raise ValueError("conditions must name at least one condition")

    @property
    def allowed_conditions(self) -> tuple[str, ...]:
        """The comma-separated `conditions`, parsed into uppercase names."""
        return tuple(
            filter(None, (name.strip().upper() for name in self.conditions.split(",")))
        )


@dataclass(frozen=True)
class QcBounds:
    """Inclusive bounds on a cell's covered CG sites and methylation percentage; `None` means unbounded."""

    min_sites: int | None = 300_000
    max_sites: int | None = 10_000_000
    min_meth: float | None = 55
    max_meth: float | None = None


# Default site bounds divided by 1,000, for pilot runs with low sequencing depth.
SHALLOW_QC = QcBounds(min_sites=300, max_sites=10_000)


@dataclass(frozen=True)
class CountSettings:
    """Settings for counting: the context filter, the bin size and the approximate calls per resumable part.

    An interrupted job loses at most one part. The default part size takes a few minutes on a single machine;
    increase it on a cluster.
    """

    context: str = "CGN"
    bin_size: int = 5000
    width: str = "auto"
    calls_per_part: int = 250_000_000

    def __post_init__(self) -> None:
        _require_choice("width", self.width, ("auto", "uint16", "uint32", "uint64"))
        _require_positive(self, "bin_size", "calls_per_part")


@dataclass(frozen=True)
class ScoreSettings:
    """Settings for reducing hypomethylation scores to the components used for clustering.

    `loadings` is either `shared` (broadcast to all tasks, which is fastest) or `table` (kept distributed,
    which scales to any number of bins).
    """

    store_cutoff: float = 0.9
    binarize_cutoff: float = 0.95
    min_cell_percent: float = 0.5
    components: int = 30
    p_cutoff: float = 0.1
    loadings: str = "shared"

    def __post_init__(self) -> None:
        _require_choice("loadings", self.loadings, ("shared", "table"))


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for community detection, t-SNE and consensus clustering on uncorrected components.

    `classifier` assigns cells to consensus cores and is either `discriminant` or `forest` (sized by `trees`).
    For every Leiden run, on any graph, the upper levels are partitioned into one shard per `rows_per_shard`
    nodes and edges.
    """

    neighbors: int = 25
    resolution: float = 1.0
    perplexity: float = 30
    repeats: int = 500
    repeat_resolution: float = 0.5
    consensus_rate: float = 0.5
    min_core_size: int = 10
    train_share: float = 0.5
    max_train_cells: int = 500
    max_confusion: float = 0.25
    max_merge_steps: int = 20
    classifier: str = "discriminant"
    trees: int = 64
    tree_depth: int = 12
    rows_per_shard: int = 250_000

    def __post_init__(self) -> None:
        _require_choice("classifier", self.classifier, ("discriminant", "forest"))
        _require_positive(
            self, "neighbors", "perplexity", "repeats", "train_share", "max_train_cells"
        )
        _require_positive(self, "trees", "tree_depth", "rows_per_shard")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the variational count model and its training; `batch_column=None` disables batch correction.

    `workers` tasks train in parallel, and their weights are averaged after about `steps_per_averaging`
    minibatches each. More cells therefore mean more averaging rounds per epoch, not larger rounds. Between
    rounds, `weights` are either broadcast from the driver (`shared`) or kept distributed (`table`). `auto`
    broadcasts only when an epoch is a single round, so driver load doesn't grow with the number of cells.
    """

    batch_column: str | None = "sample_id"
    likelihood: str = "betabinomial"
    dispersion: str = "region"
    latent_size: int = 20
    hidden_size: int = 128
    hidden_layers: int = 1
    max_epochs: int = 500
    minibatch_size: int = 32
    workers: int = 8
    steps_per_averaging: int = 64
    learning_rate: float = 0.01
    validation_share: float = 0.1
    patience: int = 5
    weights: str = "auto"

    def __post_init__(self) -> None:
        _require_choice("weights", self.weights, ("auto", "shared", "table"))
        _require_choice("likelihood", self.likelihood, ("betabinomial", "binomial"))
        _require_choice("dispersion", self.dispersion, ("region", "region-cell"))
        _require_positive(
            self, "latent_size", "hidden_size", "hidden_layers", "max_epochs"
        )
        _require_positive(
            self,
            "minibatch_size",
            "workers",
            "steps_per_averaging",
            "learning_rate",
            "patience",
        )


@dataclass(frozen=True)
class LayoutSettings:
    """Settings for the neighbour graph, communities and layouts of the batch-corrected latent space.

    In every layout, blocks of cells synchronize positions `exchanges` times per 250 epochs. A cell with more
    than 1,024 edges is updated only at those points, so `exchanges=250` updates it as often as any other cell.
    """

    neighbors: int = 15
    resolution: float = 1.0
    min_dist: float = 0.5
    spread: float = 1.0
    target_column: str = "cell_type"
    target_weights: str = "0.2 0.5 0.7 0.9"
    exchanges: int = 10

    def __post_init__(self) -> None:
        _require_positive(self, "neighbors", "spread", "exchanges")


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    `strict` raises errors for violations that are otherwise only reported, and `force` rebuilds a count matrix
    that is already complete. `neighbor_search` and `silhouettes` are each `exact` or `approximate`, regardless
    of data size.
    """

    strict: bool = False
    force: bool = False
    seed: int = 0
    use_whitelist: bool = True
    site_folder: str = "sites"
    staged_folder: str = "/staged"
    sample_pattern: str = SAMPLE_IN_CELL_ID_PATTERN
    neighbor_search: str = "exact"
    silhouettes: str = "approximate"
    keys: CellKeys = CellKeys()
    design: StudyDesign = StudyDesign()
    qc: QcBounds = QcBounds()
    counts: CountSettings = CountSettings()
    scores: ScoreSettings = ScoreSettings()
    clusters: ClusterSettings = ClusterSettings()
    model: ModelSettings = ModelSettings()
    layout: LayoutSettings = LayoutSettings()

    def __post_init__(self) -> None:
        for name in ("neighbor_search", "silhouettes"):
            _require_choice(name, getattr(self, name), ("exact", "approximate"))

    def override(self, overrides: Mapping[str, object]) -> "Settings":
        """Return a copy with overrides applied by dotted name, such as `{"model.max_epochs": "50"}`."""
        settings = self
        for name, value in overrides.items():
            settings = _apply_override(settings, name, str(value))
        return settings


DEFAULTS = Settings()


def _apply_override(section, dotted_name: str, raw_value: str):
    name, _, subkey = dotted_name.partition(".")
    field_type = typing.get_type_hints(type(section)).get(name)
    if field_type is None or is_dataclass(field_type) != bool(subkey):
        raise ValueError(f"{type(section).__name__} has no setting {dotted_name!r}")
    value = (
        _apply_override(getattr(section, name), subkey, raw_value)
        if subkey
        else _parse_value(raw_value, field_type)
    )
    return replace(section, **{name: value})


def _parse_value(raw_value: str, field_type):
    base_type, *optional = typing.get_args(field_type) or (field_type,)
    if optional and raw_value.lower() == "none":
        return None
    if base_type is bool:
        _require_choice("a switch", raw_value.lower(), ("true", "false"))
        return raw_value.lower() == "true"
    return base_type(raw_value)
