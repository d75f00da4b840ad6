"""Predefined `(spark, data_dir)` queries that run the operators on full tables.

`data_dir` contains `documents.parquet`. Some queries also need `labels`, `benchmark` or `pages` there.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.llm import quality_rules
from cytobin.llm.byte_pairs import BytePairCodec, encode_documents
from cytobin.llm.collocations import count_phrases, rank_collocations
from cytobin.llm.decontamination import flag_contaminated
from cytobin.llm.infilling import apply_infilling, restore_text
from cytobin.llm.language_id import identify_languages, train_language_model
from cytobin.llm.licenses import scan_licenses
from cytobin.llm.line_quality import score_quality, train_quality_model
from cytobin.llm.minhash import SimilaritySettings
from cytobin.llm.near_duplicates import near_duplicate_groups
from cytobin.llm.packing import pack_pieces
from cytobin.llm.repeats import remove_repeats
from cytobin.llm.storage import materialize_table
from cytobin.llm.tokens import tokenize_pieces
from cytobin.llm.url_filter import ALLOW, BLOCK, classify_urls, train_url_model
from cytobin.llm.warc import page_id_sql, read_archives, write_archives
from cytobin.sources.folders import create_scratch_folder

# Selects the 25% of documents held out from all model training.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

TOKENIZER_NAME = "word_bpe_49k.json"
BYTE_TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return pieces of up to 4,096 tokens with a CRC-32 of their ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal counts and a digest of the remainder.

    Fifty words are often shorter than 400 bytes, so this also reports whether a document has any repeated
    passage of at least 400 bytes or more than fifty words, and how many bytes those passages cover.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, report_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(passages) > 0 AS has_repeated_passage",
        "aggregate(passages, 0L, (total, span) -> total + span.stop - span.start) AS repeated_passage_bytes",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens and return each piece's sequence and offset."""
    pieces_df = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the minimal policy, and the standard policy result."""
    metrics_df = materialize_table(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(
        metrics_df, quality_rules.STANDARD_POLICY
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"NOT {quality_rules.MINIMAL_POLICY.keeps('failed_bits')} AS base_failed",
        *("kept", "policy", "failed_bits", "failed_rules"),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus each quality rule affects under each policy."""
    return quality_rules.compute_ablations(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the non-holdout labels. Scores of 0.7 or more count as good."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_quality(
        docs, train_quality_model(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.7D) AS predicted",
        "size(line_scores) AS n_lines",
        "size(filter(line_scores, good -> good < 0.5)) AS n_bad_lines",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, training_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL by its longest match in `URL_RULES`, falling back to a boosted tree model.

    The model is trained on `training_df` (columns `url` and `blocked`), which defaults to the `url_labels` table.
    """
    model = train_url_model(
        read_table(spark, data_dir, "url_labels")
        if training_df is None
        else training_df
    )
    return classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license phrases and license template matches in each document.

    `score` is 0 with no match, 0.5 for phrase matches only, and increases to 1 with the best template's coverage.
    """

    def format_labels_sql(matches_column: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_column}.label)), ',')"

    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.selectExpr(
        "*", "filter(matches, found -> found.phrase) AS phrases"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        f"{format_labels_sql('phrases')} AS base_labels",
        f"{format_labels_sql('matches')} AS labels",
        "coalesce(array_max(transform(matches, found -> if(found.phrase, 1, 1 + found.coverage) / 2)), 0D) AS score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count, closest item and its word edit distance."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).edits AS edits",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata. A corrupt archive raises an error."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    corruption_error_expr = (
        "raise_error(concat_ws(' ', gap_reason, 'at byte', offset, 'of', path))"
    )
    return read_archives(spark, folder.path).selectExpr(
        f"{page_id_sql('record_id')} AS page_id",
        "payload_bytes",
        "payload_digest",
        f"if(gap_reason IS NULL, record_type, {corruption_error_expr}) AS record_type",
        f"{page_id_sql('refers_to')} AS refers_to",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to five words seen at least 100 times."""
    return rank_collocations(count_phrases(read_table(spark, data_dir, "documents")))


def byte_pair_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded text."""
    codec = BytePairCodec.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_NAME)
    )
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return apply_infilling(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )
