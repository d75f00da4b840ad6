"""Allow or block URLs using manual rules, falling back to gradient-boosted trees on lexical features."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.llm.storage import materialize_table
from cytobin.scaling.keys import uniform_hash_sql
from cytobin.scaling.lineage import MaterializedTable, materialize_with_stats

ALLOW, BLOCK = "allow", "block"

_TRAINING_TASKS = 4
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_LEXICAL_FEATURES = {
    "url_length": "length(address)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(address, '[0-9]') / greatest(length(address), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "parameters": "regexp_count(query, '[^&]+')",
    "tracking_parameters": "regexp_count(query, '(^|&)(utm_|ref=|gclid=|fbclid=)')",
}

# Suffixes to count- and target-encode: the top-level domain, the last two host labels and the file extension.
_SUFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,5})$')",
}


@dataclass(frozen=True)
class UrlModel:
    """The fitted `trees` (None if there was no training data) and per-suffix counts of the labelled URLs."""

    trees: GBTClassificationModel | None
    suffixes: MaterializedTable


def split_urls(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path` columns. Both are empty if `url` is null or has no `://`."""
    host, path = (
        F.regexp_extract(F.expr("coalesce(string(url), '')"), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_training_urls: int = 50_000,
    trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Compute suffix statistics from all (`url`, `blocked`) rows and fit trees on about `max_training_urls` of them.

    Null labels are dropped and URLs are deduplicated. Conflicting labels resolve to blocked.
    """
    deduplicated = (
        labelled_urls.filter("blocked IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("max(double(blocked)) AS label"))
    )
    examples = split_urls(materialize_table(deduplicated)).withColumn(
        "half", F.expr("pmod(xxhash64(host), 2)")
    )
    stack_args = ", ".join(
        f"'{kind}', {suffix_expr}" for kind, suffix_expr in _SUFFIX_EXPRS.items()
    )
    suffix_stats = materialize_with_stats(
        examples.selectExpr(
            "label",
            "half",
            f"stack({len(_SUFFIX_EXPRS)}, {stack_args}) AS (kind, suffix)",
        )
        .groupBy("kind", "suffix")
        .agg(
            F.expr("array(count_if(half = 0), count_if(half = 1)) AS known"),
            F.expr(
                "array(count_if(half = 0 AND label = 1), count_if(half = 1 AND label = 1)) AS blocked"
            ),
        )
    )
    if not (num_examples := examples.count()):
        return UrlModel(None, suffix_stats)
    sample = examples.filter(
        F.expr(uniform_hash_sql("url", seed, "url sample"))
        < max_training_urls / num_examples
    )
    # Use out-of-fold statistics, from the other half of the hosts, to avoid target leakage.
    features_df = _with_features(sample, suffix_stats, "2 * {0}[1 - half]").select(
        "url", "label", "features"
    )
    train_df = features_df.repartitionById(
        _TRAINING_TASKS, F.hash("url")
    ).sortWithinPartitions("url")
    return UrlModel(
        GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed).fit(
            train_df
        ),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Return `host`, `path`, the matching `rule`, `verdict` and `block_score` for each (`page_id`, `url`) row.

    `rules` maps patterns like `example.org/docs/` to `allow` or `block`. A rule matches URLs on its host or
    any subdomain by path prefix. The longest match takes precedence, with ties going to the last rule in
    sort order. If no rule matches, a URL is blocked when its score exceeds 0.5; a model with no trees
    scores every URL 0. A null URL is treated as an empty string.
    """
    urls = split_urls(pages.select("page_id", "url")).withColumn(
        "fit", _longest_matching_rule(rules or {})
    )
    if model.trees is None:
        scored = urls.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.trees.transform(
            _with_features(urls, model.suffixes, "{0}[0] + {0}[1]")
        )
        scored = scored.withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    verdict_expr = (
        f"coalesce(fit.verdict, if(block_score > 0.5, '{BLOCK}', '{ALLOW}')) AS verdict"
    )
    return scored.selectExpr(
        "page_id", "host", "path", "fit.rule", verdict_expr, "block_score"
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule, verdict in sorted(
        rules.items(), key=lambda item: (len(item[0]), item[0]), reverse=True
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _entropy_sql(column: str) -> str:
    """Return SQL that computes a string's Shannon entropy in one pass over its sorted characters."""
    run_length = "if(letter = seen.letter, seen.run + 1, 1)"
    increment = f"{run_length} * log2({run_length}) - ({run_length} - 1) * log2(greatest({run_length} - 1, 1))"
    return f"""aggregate(
        sort_array(split({column}, '')),
        named_struct('letter', '', 'run', 0, 'total', 0D),
        (seen, letter) -> named_struct('letter', letter, 'run', {run_length}, 'total', seen.total + {increment}),
        seen -> log2(greatest(length({column}), 1)) - seen.total / greatest(length({column}), 1))"""


def _with_features(
    urls: DataFrame, suffix_stats: MaterializedTable, count_template: str
) -> DataFrame:
    """Add a `features` vector of the lexical features plus each suffix's log count and smoothed block rate.

    `count_template` is a SQL template that reduces a suffix's counts in the two host folds to a single count.
    """
    total, blocked = (
        f"coalesce({count_template.format(name)}, 0)" for name in ("known", "blocked")
    )
    features = [
        *_LEXICAL_FEATURES.values(),
        _entropy_sql("address"),
        _entropy_sql("host"),
    ]
    for kind, suffix_expr in _SUFFIX_EXPRS.items():
        counts = suffix_stats.lookup(
            suffix_stats.table.filter(F.col("kind") == kind).drop("kind")
        )
        stat_exprs = {
            f"{kind}_count": f"log1p({total})",
            f"{kind}_rate": f"({blocked} + 1) / ({total} + 2)",
        }
        joined = urls.withColumn("suffix", F.expr(suffix_expr)).join(
            counts, "suffix", "left"
        )
        urls = joined.selectExpr(
            *urls.columns, *(f"{expr} AS {name}" for name, expr in stat_exprs.items())
        )
        features += stat_exprs
    return (
        urls.withColumn("address", F.expr("coalesce(string(url), '')"))
        .withColumn("query", F.regexp_extract("address", "^[^?#]*[?]([^#]*)", 1))
        .withColumn(
            "features",
            array_to_vector(
                F.array(*(F.expr(expr).cast("double") for expr in features))
            ),
        )
    )
