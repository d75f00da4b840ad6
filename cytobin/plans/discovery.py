"""Take stock of a tree of raw files on any file system, so that later jobs needn't list it again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.operators.catalogs import classify_files
from cytobin.sources.folders import Folder
from cytobin.sources.raw_files import LISTING_SCHEMA
from cytobin.sources.study import Study

INVENTORY_FILE = "file_listing.parquet"


def compare_listings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each `file_path` whose `change` is `added`, `removed` or, by its size or time, `modified`."""
    before, after = (
        listing.selectExpr("file_path", f"struct(size_bytes, modified_at) AS {name}")
        for listing, name in ((earlier, "before"), (later, "after"))
    )
    change = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'modified' END AS change"
    return (
        before.join(after, "file_path", "full")
        .filter("NOT before <=> after")
        .selectExpr("file_path", change)
    )


def discover_files(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the study's raw files, tell each one's kind and cell, and report what has changed since the last run.

    Tasks list the tree and no file is opened. The returned inventory is published as `file_listing.parquet`, which
    other jobs accept in place of the folder. `totals.tsv` adds it up per root and kind.
    """
    earlier = out.read_all(
        [f"{version.name}/{INVENTORY_FILE}" for version in out.versions()[-1:]],
        LISTING_SCHEMA,
    )
    with out.publish() as result:
        inventory = result.write(
            INVENTORY_FILE, classify_files(study["file_listing"], settings.site_folder)
        )
        totals = inventory.groupBy("root", "kind").agg(
            F.expr("count(*) AS files"),
            F.expr("count(DISTINCT cell_id) AS cells"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("count(problem) AS problems"),
        )
        result.write_all(
            {"totals.tsv": totals, "changes": compare_listings(earlier, inventory)}
        )
    return inventory
