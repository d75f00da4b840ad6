"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of (spark, docs, data_dir). All stages except the last preserve the input columns,
regardless of their names. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cytobin.llm.decontamination import drop_contaminated
from cytobin.llm.minhash import SimilaritySettings
from cytobin.llm.near_duplicates import drop_near_duplicates
from cytobin.llm.packing import pack_pieces
from cytobin.llm.quality_rules import TRAINING_POLICY, filter_by_policy
from cytobin.llm.queries import (
    PIECE_COLUMNS,
    SEQUENCE_TOKENS,
    checksummed_pieces,
    read_table,
)
from cytobin.llm.repeats import cut_repeats
from cytobin.llm.storage import materialize_table
from cytobin.session import build_session
from cytobin.sources.folders import Folder, create_scratch_folder

# A repeated passage is removed if it reaches either the byte threshold or the word threshold.
MIN_REPEAT_BYTES = 250
MIN_REPEAT_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the training policy to each row independently, dropping low-quality, abusive, null and empty texts."""
    return filter_by_policy(docs, TRAINING_POLICY)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Rows with null ids are all kept."""
    return drop_near_duplicates(docs, SimilaritySettings(percent=80, width=5))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long repeated passages, drop documents that become empty, and recompute `n_chars`.

    Every occurrence is removed, so run `deduplicate` first or all copies of a duplicated long document are lost.
    """
    return cut_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, returning each piece's token `ids` and sequence position. Null text yields only the end token."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Each stage's output is written as Parquet under the stage name in `out_dir` (a scratch folder by default)
    and read back as the input to the next stage.
    """
    folder = (
        Folder(spark, out_dir) if out_dir else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), folder, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        required=True,
        help="holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        required=True,
        help="a new folder for each stage's result",
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
