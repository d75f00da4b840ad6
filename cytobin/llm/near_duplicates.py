"""Cluster near duplicates using MinHash LSH buckets and star graphs of candidate edges.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each LSH bucket links its members to one hub, so a bucket of n texts produces n - 1 candidate edges.
   A hub's edges form its star, and any two texts that share a bucket also share a star.
3. Stars are split into blocks, and edges are verified on full shingle sets one block at a time. Members
   that don't match the hub become hubs within their block, which finds edges that bypass the hub.
4. A multi-block star may still have edges between blocks. Prefix filtering finds these: such a pair must
   share one of the few shingles of each text that are rarest in the star. Members that aren't connected yet
   are regrouped by those shingles and compared, unless their set sizes already rule out a match.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.graph.components import connected_components_from_links
from cytobin.llm.corpus import (
    TEXT_EXPR,
    ROW_STRUCT_EXPR,
    Columns,
    map_groups,
    apply_text_udf,
    with_salted_aggregates,
)
from cytobin.llm.minhash import SimilaritySettings
from cytobin.llm.storage import materialize_table
from cytobin.llm.words import mark_run_starts
from cytobin.scaling.arrays import to_list_array
from cytobin.sources.folders import Folder, temporary_folder

BLOCK_TEXTS = 256

# A text's weight for block sizing: one unit per 4096 shingles, rounded up.
_WEIGHT_EXPR = "ceil(n_shingles / 4096)"
_PANELS_PER_BLOCK = 8

_VERIFIED_SCHEMA = (
    "hub bigint, doc_id bigint, n_shingles bigint, old_label bigint, label bigint, label_size bigint, "
    "rarest array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept`.

    A-Z are lower-cased and words are split on ASCII whitespace. A text without words matches nothing.
    Rows that share an id count as one document with the edges of all its texts. Rows with a null id are not
    compared: they get a null `component_id` and are kept. `block_texts` bounds memory use per task and does
    not affect the result.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    signature = apply_text_udf(
        partial(_compute_signatures, similarity),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    with temporary_folder(docs.sparkSession) as work_dir:
        signatures = materialize_table(
            texts.select("doc_id", signature.alias("signature")).select(
                "doc_id", "signature.*"
            ),
            work_dir,
        )
        comparable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        sets = materialize_table(
            with_salted_aggregates(
                comparable, "digest", "doc_id", first_id="min(doc_id)"
            ),
            work_dir,
        )
        stars = materialize_table(
            _build_stars(sets.filter("doc_id = first_id"), block_texts, work_dir),
            work_dir,
        )
        member_texts = materialize_table(
            texts.join(stars, "doc_id", "left_semi").withColumn(
                "text", F.expr(TEXT_EXPR)
            ),
            work_dir,
        )

        verified = materialize_table(
            _verify_candidates(
                _split_stars_into_blocks(stars), member_texts, similarity
            ),
            work_dir,
        )
        if not stars.filter("blocks > 1").isEmpty():
            comparison_groups = _build_comparison_groups(
                materialize_table(
                    _prefix_filter_candidates(verified, similarity.percent), work_dir
                ),
                block_texts,
            )
            verified = verified.union(
                materialize_table(
                    _verify_candidates(comparison_groups, member_texts, similarity),
                    work_dir,
                )
            )

        near_edges = verified.filter("label != old_label").selectExpr(
            "label AS a", "old_label AS b"
        )
        exact_edges = sets.filter("doc_id != first_id").select("first_id", "doc_id")
        components = materialize_table(
            connected_components_from_links(near_edges.union(exact_edges)), work_dir
        )
        min_ids = with_salted_aggregates(
            components, "component", "node", least_id="min(node)"
        ).selectExpr("node AS doc_id", "least_id")
        groups = signatures.join(min_ids, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(least_id, doc_id) AS component_id"
        )
        return materialize_table(groups).withColumn(
            "kept", F.expr("doc_id <=> component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Remove near duplicates, keeping the row with the minimum id in each group.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are all kept.
    """
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize_table(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    rows = docs.selectExpr(ROW_STRUCT_EXPR, "bigint(doc_id) AS doc_id")
    deduplicated = rows.join(affected_ids, "doc_id", "left_anti").select("row")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        min_text_row = F.expr("min_by(row, coalesce(row.text, '')) AS row")
        deduplicated = deduplicated.union(
            rows.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_text_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_signatures(similarity: SimilaritySettings, texts: pa.Array) -> Columns:
    sets = similarity.shingle_sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": to_list_array(similarity.buckets(sets)),
    }


def _build_stars(sets: DataFrame, block_texts: int, work_dir: Folder) -> DataFrame:
    """Return a row for each member of each star, hub included, with its `hub` and the star's number of `blocks`.

    A bucket's hub is the member with the most bucket collisions across all bands. This tends to be the text
    the others were copied from, so there are few stars and most of their edges pass verification.
    """
    banded = sets.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    collisions = with_salted_aggregates(
        banded, "bucket", "doc_id", having="size > 1", size="sum(1)"
    )
    collision_counts = materialize_table(
        collisions.withColumn(
            "mates", F.expr("sum(size - 1) OVER (PARTITION BY doc_id)")
        ),
        work_dir,
    )
    edges = with_salted_aggregates(
        collision_counts, "bucket", "doc_id", best="max(struct(mates, doc_id))"
    )
    members = materialize_table(
        edges.selectExpr("best.doc_id AS hub", "doc_id", "n_shingles").distinct(),
        work_dir,
    )
    weighted = with_salted_aggregates(
        members, "hub", "doc_id", weight=f"sum({_WEIGHT_EXPR})"
    )
    return weighted.selectExpr(
        "hub", "doc_id", "n_shingles", f"ceil(weight / {block_texts}) AS blocks"
    )


def _split_stars_into_blocks(stars: DataFrame) -> DataFrame:
    """Hash-partition each star's members into blocks.

    The hub and a small random sample of members (`leads`) are replicated to every block, so that all blocks
    agree on which shingles are rare and on the labels of the larger components.
    """
    is_replicated = f"doc_id = hub OR (blocks > 1 AND pmod(xxhash64(doc_id, hub), blocks * {_PANELS_PER_BLOCK}) = 0)"
    return (
        stars.selectExpr(
            "*", f"{is_replicated} AS leads", "pmod(xxhash64(doc_id), blocks) AS home"
        )
        .withColumn(
            "block", F.expr("explode(if(leads, sequence(0L, blocks - 1), array(home)))")
        )
        .selectExpr(
            *(
                "xxhash64(hub, block) AS group",
                "hub",
                "doc_id",
                "doc_id AS label",
                "leads",
            ),
            "blocks > 1 AND block = home AS reports",
        )
    )


def _prefix_filter_candidates(verified: DataFrame, percent: int) -> DataFrame:
    """Return the members that could still gain an edge at each `site`, a hash of the hub and a prefix shingle.

    If a shingle is the rarest that two members share, their overlap is limited to the shingles from that position
    on. This bounds the set size of a match, which prunes nearly all candidates for a star's common shingles.
    """
    postings = verified.selectExpr(
        "* EXCEPT (rarest)", "posexplode(rarest) AS (place, shingle)"
    ).selectExpr(
        *("hub", "doc_id", "n_shingles", "label", "label_size"),
        "xxhash64(hub, shingle) AS site",
        f"(n_shingles - place) * {100 + percent} DIV {percent} - n_shingles AS largest_partner",
    )
    aggregates = {
        "lowest": "min(label)",
        "highest": "max(label)",
        "main": "max(struct(label_size, label))",
        "smallest": "min(n_shingles)",
        "largest_wanted": "max(if(label = hub, NULL, largest_partner))",
    }
    return (
        with_salted_aggregates(
            postings, "site", "doc_id", having="lowest < highest", **aggregates
        )
        .filter(
            "smallest <= largest_partner AND (label != hub OR n_shingles <= largest_wanted)"
        )
        .selectExpr(
            "site",
            "hub",
            "doc_id",
            "n_shingles",
            "label",
            "label != main.label AS leads",
        )
    )


def _build_comparison_groups(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Pair up blocks so that candidates outside a site's largest component are compared with all others there.

    Sites with the same membership fingerprint (`company`), such as the shingles around a single edit, are
    compared only once.
    """
    weights = {
        "loose": f"sum(if(leads, {_WEIGHT_EXPR}, 0))",
        "settled": f"sum(if(leads, 0, {_WEIGHT_EXPR}))",
    }
    aggregates = {
        **weights,
        "present": "sum(1)",
        "company": "bit_xor(xxhash64(doc_id, n_shingles, leads))",
    }
    group_key = "xxhash64(company, loose, settled, least(own, other), greatest(own, other)) AS group"
    return (
        with_salted_aggregates(
            candidates,
            "site",
            "doc_id",
            having="loose > 0 AND present > 1",
            **aggregates,
        )
        .withColumns({name: F.ceil(F.col(name) / block_texts) for name in weights})
        .withColumn(
            "own",
            F.expr(
                "if(leads, pmod(xxhash64(doc_id), loose), loose + pmod(xxhash64(doc_id), settled))"
            ),
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0L, if(leads, loose + settled, loose) - 1))"),
        )
        .filter("own != other OR loose + settled = 1")
        .selectExpr(group_key, "hub", "doc_id", "label", "leads", "false AS reports")
        .distinct()
    )


def _verify_candidates(
    groups: DataFrame, member_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare the members of each group by exact Jaccard similarity, hub first, and return their updated `label`.

    Members with `reports` set also get their prefix shingles in `rarest`.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        group, hub, doc_id, leads = (
            np.asarray(batch[name]) for name in ("group", "hub", "doc_id", "leads")
        )
        batch = batch.take(np.lexsort((doc_id, ~leads, doc_id != hub, group)))
        label, leads, needs_prefix = (
            np.array(batch[name]) for name in ("label", "leads", "reports")
        )
        sets = similarity.shingle_sets(batch["text"])
        label_size = np.zeros_like(label)
        prefix_by_row = {}
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(group)), len(batch)]
        ):
            label[start:stop] = group_labels = similarity.connect(
                sets[start:stop], label[start:stop]
            )
            if needs_prefix[start:stop].any():
                sample_rows, prefix_rows = (
                    start + np.flatnonzero(flags[start:stop])
                    for flags in (leads, needs_prefix)
                )
                prefixes = similarity.rarest_shingles(
                    [sets[row] for row in prefix_rows],
                    [sets[row] for row in sample_rows],
                )
                prefix_by_row.update(zip(prefix_rows.tolist(), prefixes))
                _, inverse, sizes = np.unique(
                    group_labels, return_inverse=True, return_counts=True
                )
                label_size[start:stop] = sizes[inverse]
        return {
            "hub": batch["hub"],
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "old_label": batch["label"],
            "label": label,
            "label_size": label_size,
            "rarest": [prefix_by_row.get(row) for row in range(len(batch))],
        }

    return map_groups(
        groups.join(member_texts, "doc_id"), "text", verify_batch, _VERIFIED_SCHEMA
    )
