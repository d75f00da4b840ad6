"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Implements set-oriented mining (SETM; Houtsma and Swami, 1995) using only DataFrame operations. Occurrences of
the frequent phrases of each length are stored in a table sorted by segment (`piece`) and position. A sort-merge
self-join on adjacent positions generates the candidates of the next length. Candidates are counted per phrase,
and only the occurrences of frequent phrases are stored for the next iteration.

Each text stays in one shard throughout, so the merge joins need no shuffle or sort. Counts are partially
aggregated before the shuffle, so even a phrase that makes up a third of the corpus shuffles one row per task.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm.corpus import TEXT_EXPR
from cytobin.llm.storage import PARQUET_OPTIONS, enable_sort_merge_bucket_joins
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import (
    MAX_BROADCAST_BYTES,
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.scaling.preferences import eager_shuffle_cleanup
from cytobin.sources.folders import temporary_folder
from cytobin.sources.sorted_tables import SortedTable, cap_shard_count

UNDETERMINED = "und"

_OCCURRENCE_SCHEMA = (
    "doc int, piece bigint, position int, following int, phrase_id bigint"
)
_BY_POSITION = ("piece", "position", "doc")
_BY_FOLLOWING = ("piece", "following", "doc")

# Segment delimiters, in addition to the period. Phrases never span a delimiter.
_PIECE_DELIMITERS = ",;:!?\n\v\f\r"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent `phrases` of every length, including single words, and word count `totals` per language.

    Each phrase has a `lang`, its space-joined text (`phrase`), its length (`words`), its `count`, and the counts
    of its prefixes and suffixes, both ordered from longest to shortest. `head` and `tail` are the `phrase_id`
    of its longest prefix and suffix among the phrases of length `words - 1`.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> PhraseCounts:
    """Compute exact counts per `lang` of all phrases of up to `max_words` words that occur at least `min_count` times.

    A-Z are lowercased. Texts are split into segments on line breaks and `.,;:!?`, and segments into words on
    spaces and tabs. Occurrences may overlap, and duplicate rows are counted. A null `lang` is treated as `und`.
    At most `broadcast_bytes` of frequent phrases are broadcast; this limit does not affect the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    spark = docs.sparkSession
    num_shards = cap_shard_count(
        spark, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    texts = docs.selectExpr(
        "hash(doc_id, text) AS doc",
        f"coalesce(string(lang), '{UNDETERMINED}') AS lang",
        "text",
    )
    with temporary_folder(spark) as temp_dir, eager_shuffle_cleanup(
        spark
    ), enable_sort_merge_bucket_joins(spark):
        word_counts = _count_words(texts, min_count)
        levels, join_keys = [_frequent_words(word_counts)], ["lang", "word"]
        # Segment ids depend on row order, so the texts must have the same order on every read.
        candidates = _word_occurrences(
            texts.repartition(num_shards, "doc").sortWithinPartitions(*texts.columns)
        )
        while len(levels) < max_words and levels[-1].rows:
            occurrence_table = SortedTable(
                temp_dir / f"length-{len(levels)}",
                _OCCURRENCE_SCHEMA,
                "doc",
                num_shards,
            )
            occurrences = _filter_frequent(
                candidates, levels[-1], join_keys, broadcast_bytes
            )
            occurrence_table.write(occurrences, _BY_POSITION, **PARQUET_OPTIONS)
            candidates, join_keys = _extend_phrases(occurrence_table), ["head", "tail"]
            levels.append(_frequent_extensions(candidates, levels[-1], min_count))
    phrases = reduce(DataFrame.unionByName, (level.table for level in levels)).drop(
        "word"
    )
    return PhraseCounts(
        phrases, word_counts.groupBy("lang").agg(F.expr("sum(count) AS n"))
    )


def rank_collocations(
    counts: PhraseCounts, per_language: int = 2000, absorbed_percent: int = 100
) -> DataFrame:
    """Return the top multi-word phrases per language: `lang`, 1-based `rank`, `phrase`, and its statistics.

    A phrase occurs `a` times among its language's `n` words. Splitting it in two gives parts that occur `l` and
    `r` times, and the exact score floor(1000 a n / (l r)). The lowest-scoring split is used, the earliest on ties,
    and `cut` is the number of words before it. A phrase is excluded if a longer frequent phrase that contains
    it has at least `absorbed_percent` of its count. Ties in `score` are broken by descending `a`, then by
    ascending phrase in UTF-8 byte order.
    """
    if per_language < 1 or not 0 < absorbed_percent <= 100:
        raise ValueError(
            "per_language must be positive, and absorbed_percent between 1 and 100"
        )
    candidates = counts.phrases.filter("words > 1")
    # Counts never increase as a phrase is extended, so checking one-word extensions is sufficient.
    extensions = (
        candidates.selectExpr(
            "words - 1 AS words", "explode(array(head, tail)) AS phrase_id", "count"
        )
        .groupBy("words", "phrase_id")
        .agg(F.expr("max(count) AS extended"))
    )
    to_decimal = "CAST({} AS decimal(38, 0))".format
    left_count = "prefix_counts[words - 1 - cut]"
    right_count = "suffix_counts[cut - 1]"
    score = f"({to_decimal('count')} * n * 1000) DIV ({to_decimal(left_count)} * {right_count})"
    splits = f"transform(sequence(1, words - 1), cut -> struct({score} AS score, cut, {left_count} AS l, {right_count} AS r))"
    scored = (
        candidates.join(extensions, ["words", "phrase_id"], "left")
        .filter(f"100 * coalesce(extended, 0) < {absorbed_percent} * count")
        .join(materialize_with_stats(counts.totals).lookup(), "lang")
        .selectExpr(
            "lang", "phrase", "count AS a", "n", f"inline(array(array_min({splits})))"
        )
    )
    # Assign a global row index over sorted ranges, so a language can span as many tasks as it needs.
    indexed = add_row_index(
        scored, ["lang", F.desc("score"), F.desc("a"), "phrase"], "place"
    ).table
    offsets = materialize_with_stats(
        indexed.groupBy("lang").agg(F.expr("min(place) AS start"))
    )
    stat_cols = ("a", "l", "r", "n", "score", "bigint(cut) AS cut")
    ranked = indexed.join(offsets.lookup(), "lang").selectExpr(
        "lang", "place - start + 1 AS rank", "phrase", *stat_cols
    )
    return ranked.filter(F.col("rank") <= per_language)


def _word_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per `word` occurrence, with `doc`, `lang`, segment id (`piece`) and `position` in the segment."""
    normalized = F.translate(
        F.expr(TEXT_EXPR),
        f"{string.ascii_uppercase}\t{_PIECE_DELIMITERS}",
        f"{string.ascii_lowercase} {'.' * len(_PIECE_DELIMITERS)}",
    )
    return (
        texts.select("doc", "lang", F.explode(F.split(normalized, r"\.")).alias("text"))
        .withColumn("piece", F.monotonically_increasing_id())
        .selectExpr(
            "doc",
            "lang",
            "piece",
            "posexplode(array_remove(split(text, ' '), '')) AS (position, word)",
        )
    )


def _count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Count each frequent `word` per `lang`, aggregating all infrequent words under a null `word`."""
    counts = _word_occurrences(texts).groupBy("lang", "word").count()
    grouped = counts.groupBy(
        "lang", F.expr(f"IF(count >= {min_count}, word, NULL) AS word")
    )
    return materialize(grouped.agg(F.expr("sum(count) AS count")))


def _frequent_words(word_counts: DataFrame) -> MaterializedTable:
    return materialize_with_stats(
        word_counts.filter("word IS NOT NULL").selectExpr(
            *(
                "monotonically_increasing_id() AS phrase_id",
                "1 AS words",
                "lang",
                "word AS phrase",
                "word",
                "count",
            ),
            *("bigint(NULL) AS head", "bigint(NULL) AS tail"),
            *(
                f"CAST(array() AS array<bigint>) AS {side}_counts"
                for side in ("prefix", "suffix")
            ),
        )
    )


def _extend_phrases(occurrence_table: SortedTable) -> DataFrame:
    """Join frequent phrases at adjacent positions as the `head` and `tail` of a candidate one word longer."""
    heads = occurrence_table.read(_BY_FOLLOWING).withColumnRenamed("phrase_id", "head")
    tails = occurrence_table.read(_BY_POSITION).selectExpr(
        "doc", "piece", "position AS following", "phrase_id AS tail"
    )
    return heads.join(tails.hint("merge"), list(_BY_FOLLOWING))


def _frequent_extensions(
    candidates: DataFrame, prev_level: MaterializedTable, min_count: int
) -> MaterializedTable:
    """Count the candidates and return the frequent phrases with their attributes. `word` is a phrase's last word."""
    frequent = (
        candidates.groupBy("head", "tail").count().filter(F.col("count") >= min_count)
    )
    prepend_count = "array_prepend({0}, count) AS {0}".format
    heads = prev_level.table.selectExpr(
        "phrase_id AS head", "words", "lang", "phrase", prepend_count("prefix_counts")
    )
    tails = prev_level.table.selectExpr(
        "phrase_id AS tail", "word", prepend_count("suffix_counts")
    )
    enriched = frequent.join(prev_level.lookup(heads), "head").join(
        prev_level.lookup(tails), "tail"
    )
    extended_cols = {
        "words": F.col("words") + 1,
        "phrase": F.concat_ws(" ", "phrase", "word"),
    }
    return materialize_with_stats(
        enriched.withColumns(
            {**extended_cols, "phrase_id": F.monotonically_increasing_id()}
        )
    )


def _filter_frequent(
    candidates: DataFrame,
    frequent: MaterializedTable,
    join_keys: list[str],
    broadcast_bytes: int,
) -> DataFrame:
    """Filter the candidate occurrences to those of frequent phrases, and attach each one's `phrase_id`.

    The most frequent phrases are broadcast, up to `broadcast_bytes`. Any remaining occurrences go through a
    sort-merge join with the remaining phrases, none of which is frequent enough to cause skew.
    """
    phrases = frequent.table.select(*join_keys, "phrase_id", "count")
    if frequent.size_bytes <= broadcast_bytes:
        matched = candidates.join(F.broadcast(phrases), join_keys)
    else:
        magnitude = F.length(F.bin("count")).alias("magnitude")
        bytes_by_magnitude = phrases.groupBy(magnitude).agg(
            F.sum(F.octet_length(F.concat_ws("", *join_keys)) + 48)
        )
        total_bytes, cutoff_bits = 0, 0
        for bits, size in sorted(bytes_by_magnitude.collect(), reverse=True):
            if (total_bytes := total_bytes + size) > broadcast_bytes:
                cutoff_bits = bits
                break
        hot_phrases = F.broadcast(phrases.filter(magnitude > cutoff_bits))
        cold_matches = candidates.join(hot_phrases, join_keys, "left_anti").join(
            phrases.hint("merge"), join_keys
        )
        matched = candidates.join(hot_phrases, join_keys).unionByName(cold_matches)
    return matched.selectExpr(
        "doc", "piece", "position", "position + 1 AS following", "phrase_id"
    )
