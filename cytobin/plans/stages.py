"""Run the batch-correction workflow, from audit to supervised layouts, as named stages under one root folder."""

import io
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.plans.audit import audit_inputs
from cytobin.plans.count_matrix import CountMatrix, build_matrix
from cytobin.plans.figures import plot_embedding
from cytobin.plans.guided import publish_guided_layouts
from cytobin.plans.latent import train_latent
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)


def _with_trained_embeddings(study: Study, root: Folder) -> Study:
    return study.replace(cell_embeddings=(root / "train").latest().read("embedding"))


# Each stage takes the study, the root folder and the settings, and writes to `<root>/<stage>`.
STAGES = {
    "verify": lambda study, root, settings: audit_inputs(
        study, root / "verify", settings
    ),
    "original": lambda study, root, settings: plot_embedding(
        study, root / "original", settings
    ),
    "build": lambda study, root, settings: build_matrix(
        study, root / "build", settings
    ),
    "train": lambda study, root, settings: train_latent(
        CountMatrix.open(root / "build"), root / "train", settings
    ),
    "plots": lambda study, root, settings: plot_embedding(
        _with_trained_embeddings(study, root), root / "plots", settings
    ),
    "supervised": lambda study, root, settings: publish_guided_layouts(
        _with_trained_embeddings(study, root), root / "supervised", settings
    ),
}


@contextmanager
def _record_stage(logs: Folder, stage: str) -> Iterator[dict]:
    """Capture and publish a stage's logs and status, whether it succeeds or fails."""
    log_buffer = io.StringIO()
    package_log = logging.getLogger("cytobin")
    start_time = time.monotonic()
    handler = logging.StreamHandler(log_buffer)
    original_level = package_log.level
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    package_log.addHandler(handler)
    package_log.setLevel(min(package_log.getEffectiveLevel(), logging.INFO))
    record = {"stage": stage, "status": "failed"}
    try:
        log.info("stage %s started", stage)
        yield record
        record["status"] = "succeeded"
    except Exception as error:
        log.error("stage %s failed: %s", stage, error)
        raise
    finally:
        package_log.removeHandler(handler)
        package_log.setLevel(original_level)
        with logs.publish() as version:
            version.write_text("stage.log", log_buffer.getvalue())
            version.write_json(
                "status.json",
                {**record, "seconds": round(time.monotonic() - start_time, 1)},
            )


def run_stages(
    study: Study, root: Folder, settings: Settings = DEFAULTS, stage: str = "all"
) -> DataFrame:
    """Run one named stage or all stages in order, and return each stage's output row count.

    A failure stops the run. Rerunning is safe and reuses the verified count matrix.
    """
    if stage != "all" and stage not in STAGES:
        raise ValueError(
            f"unknown stage {stage!r}; choose from {', '.join(STAGES)} or all"
        )
    completed = []
    for stage_no, (name, run) in enumerate(STAGES.items(), start=1):
        if stage in ("all", name):
            with _record_stage(root / "logs" / name, name) as record:
                record["output_rows"] = run(study, root, settings).count()
            completed.append({"stage_no": stage_no, **record})
    schema = pa.schema(
        {"stage_no": pa.int32(), "stage": pa.string(), "output_rows": pa.int64()}
    )
    return study.spark.createDataFrame(pa.Table.from_pylist(completed, schema))
