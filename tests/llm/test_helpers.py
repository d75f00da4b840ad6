import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cytobin.llm.corpus import map_groups, apply_text_udf, with_salted_aggregates
from cytobin.llm.storage import materialize_table
from cytobin.llm.words import Words, count_byte_classes
from cytobin.sources.folders import temporary_folder
from tests.comparison import collect_sorted_rows

TEXTS = st.lists(st.text("ab\0é😀 \t\n\r\x0b\x0c\x1c\u00a0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    actual = Words.of(pa.array(["cut off", *texts])[1:])
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    all_words = sum(expected, [])
    assert actual.flat.to_pylist() == all_words and actual.counts.tolist() == [
        len(words) for words in expected
    ]
    hashes = actual.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(all_words, hashes)))
    distinct_counts, max_frequencies = actual.variety(actual.numbered()[0])
    assert distinct_counts.tolist() == [len(set(words)) for words in expected]
    assert max_frequencies.tolist() == [
        max(map(words.count, words), default=0) for words in expected
    ]


def test_counts_bytes_by_class():
    class_counts = {
        byte_class: counts.tolist()
        for byte_class, counts in count_byte_classes(pa.array(["Ab1 é|.", ""])).items()
    }
    assert class_counts == dict.fromkeys(class_counts, [1, 0])


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT string(x'61FF62') AS text")
    assert (
        docs_df.select(
            apply_text_udf(lambda texts: {"same": texts}, "same string")["same"]
        ).first()[0]
        == "a\ufffdb"
    )


def test_salted_aggregates_spread_hot_key_across_partitions(spark, many_partitions):
    skewed_df = (
        spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key").hint("merge")
    )
    aggregated_df = with_salted_aggregates(
        skewed_df, "key", "id", having="size > 1", size="sum(1)", last="max(id)"
    )
    partition_counts_df = (
        aggregated_df.selectExpr("size", "last", "spark_partition_id() AS task")
        .groupBy("size", "last", "task")
        .count()
    )
    actual = collect_sorted_rows(partition_counts_df, "size", "last", "count")
    assert {row[:2] for row in actual} == {(2000, 1999)}
    assert sum(row[2] for row in actual) == 2000 and max(row[2] for row in actual) < 400


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_group(batch):
        groups, sizes = np.unique(batch["group"], return_counts=True)
        return {"group": groups, "size": sizes}

    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS group", "'payload' AS text")
    counts_df = map_groups(
        df, "text", count_by_group, "group bigint, size bigint", size=2000
    )
    assert sorted(collect_sorted_rows(counts_df)) == [
        (group, 2 * group + 1) for group in range(30)
    ]


def test_temporary_folder_is_removed_and_spark_conf_is_unchanged(spark):
    original_conf = dict(spark.conf.getAll)
    with temporary_folder(spark) as temp_dir:
        result_df = materialize_table(
            materialize_table(spark.range(5), temp_dir).selectExpr("sum(id) AS total")
        )
        assert temp_dir.exists()
    assert (
        not temp_dir.exists()
        and collect_sorted_rows(result_df) == [(10,)]
        and dict(spark.conf.getAll) == original_conf
    )
