import math
import random
import re
from collections import Counter

import pytest

from cytobin.llm import queries
from cytobin.llm.url_filter import (
    _entropy_sql,
    _with_features,
    classify_urls,
    split_urls,
    train_url_model,
)
from cytobin.scaling import lineage
from tests.comparison import collect_sorted_rows
from tests.llm.texts import with_conflicting_columns, random_words

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.test/x": "block",
    "test/xyz": "allow",
}


def make_synthetic_urls(count, seed):
    """Yield synthetic (url, blocked) pairs. Blocked URLs have a random host, many query parameters or a bad TLD."""
    rng = random.Random(seed)
    for i, name in enumerate(random_words(count, seed, "abcdefghij")):
        yield [
            (f"https://{rng.getrandbits(64):x}.example/{name}", True),
            (f"https://{name}.example/go?a=1&b=2&c=3&id={name}", True),
            (f"https://{name}.invalid/news/{name}.html", True),
            (f"https://{name}.example/news/{name}.html", False),
            (f"https://www.{name}.test/{name}?page={i}", False),
        ][i % 5]


def parse_host_and_path(url):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    return host.encode().lower().decode(), path


def extract_suffixes(url):
    host, path = parse_host_and_path(url)
    return (
        host.split(".")[-1],
        host.split(".")[-2:],
        re.findall("[.]([A-Za-z0-9]{1,5})$", path),
    )


def reference_features(url, labels_by_url):
    (host, path), query_params = parse_host_and_path(url), url.partition("#")[
        0
    ].partition("?")[2].split("&")
    features = [len(url), len(host), len(path)]
    features += [
        sum(map(bool, parts)) for parts in (host.split("."), path.split("/"))
    ] + [host.count("-")]
    features += [
        len(re.findall("[0-9]", text)) / max(len(text), 1) for text in (url, host)
    ]
    tracking_params = [
        param
        for param in query_params
        if param.startswith(("utm_", "ref=", "gclid=", "fbclid="))
    ]
    features += [sum(map(bool, query_params)), len(tracking_params)]
    features += [
        sum(n / len(text) * math.log2(len(text) / n) for n in Counter(text).values())
        for text in (url, host)
    ]
    for i, suffix in enumerate(extract_suffixes(url)):
        labels = [
            blocked
            for train_url, blocked in labels_by_url.items()
            if extract_suffixes(train_url)[i] == suffix
        ]
        features += [math.log1p(len(labels)), (sum(labels) + 1) / (len(labels) + 2)]
    return features


def test_features_match_reference_and_conflicting_labels_resolve_to_blocked(frame):
    labels_by_url = {**dict(make_synthetic_urls(20, 3)), "http://a.b.test/x.pdf": True}
    labelled = frame(
        LABELLED, [*labels_by_url.items(), *[("http://a.b.test/x.pdf", False)] * 2]
    )
    urls = [
        "",
        "no scheme",
        "http://C-3.b.TEST/1//y.pdf?utm_a=1&&ref=2&pref=3#x?y",
        *list(labels_by_url)[:5],
    ]
    pages = split_urls(frame(PAGES, enumerate(urls)))
    suffixes = train_url_model(labelled, trees=1).suffixes
    for row in _with_features(pages, suffixes, "{0}[0] + {0}[1]").collect():
        assert list(row.features) == pytest.approx(
            reference_features(row.url, labels_by_url)
        )


def test_url_verdicts_matches_brute_force_rule_lookup(spark, frame, medium_dir):
    urls = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium_dir, "pages"), "page_id", "url"
        )
    )
    rows = queries.url_verdicts(
        spark, medium_dir, frame(LABELLED, make_synthetic_urls(50, 4))
    ).collect()
    assert len(rows) == len(urls) and {row.rule for row in rows} > {None, "net/"}
    for row in rows:
        host, path = parse_host_and_path(urls[row.page_id])
        domains = [
            ".".join(host.split(".")[start:]) for start in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            for domain in domains
            if (domain + path).startswith(rule)
        ]
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_model_classifies_held_out_urls(frame, monkeypatch):
    holdout = list(make_synthetic_urls(300, 2))
    edge_cases = [(None, None), (-1, ""), (-2, "https://a.test/" + "x1/" * 50_000)]
    pages = with_conflicting_columns(
        frame(
            PAGES,
            [(page_id, url) for page_id, (url, _) in enumerate(holdout)] + edge_cases,
        )
    )
    labelled = with_conflicting_columns(
        frame(
            LABELLED,
            [*make_synthetic_urls(600, 1), (None, False), ("https://a.test/", None)],
        )
    )
    model = train_url_model(labelled, max_training_urls=400)
    verdicts = dict(classify_urls(pages, model).select("page_id", "verdict").collect())
    assert (
        sum(
            (verdicts[page_id] == "block") == blocked
            for page_id, (_, blocked) in enumerate(holdout)
        )
        >= 291
    )
    assert verdicts[None] in ("allow", "block")

    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", 0)
    assert (
        dict(classify_urls(pages, model).select("page_id", "verdict").collect())
        == verdicts
    )


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_host_and_path(
    frame,
):
    long_path = "/" + "x1" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?b=/c#d",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=http://a.net/", "example.net", "", None, "allow"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.net:80/a\nb", "É.net:80", "/a\nb", None, "allow"),
        ("http://a.test/xyz", "a.test", "/xyz", "test/xyz", "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
        *(
            (url, "", "", None, "allow")
            for url in ("example.net/en/", "", None, None, "://")
        ),
    ]
    classified = classify_urls(
        frame(PAGES, [(7, case[0]) for case in cases]),
        train_url_model(frame(LABELLED, [])),
        RULES,
    )
    assert collect_sorted_rows(classified) == sorted(
        ((7, *case[1:], 0.0) for case in cases), key=repr
    )


def test_entropy(frame):
    actual = (
        frame("text string", [("",), ("aaaa",), ("abab",), ("aab😀",)])
        .selectExpr(_entropy_sql("text"))
        .collect()
    )
    assert all(
        math.isclose(row[0], bits, abs_tol=1e-9)
        for row, bits in zip(actual, (0, 0, 1, 1.5))
    )


def test_classify_urls_handles_empty_input_with_single_class_labels(frame):
    labelled = frame(LABELLED, [("http://a.test/", True), ("http://a.test/", False)])
    assert (
        classify_urls(frame(PAGES, []), train_url_model(labelled, trees=2)).collect()
        == []
    )


def test_rejects_rule_with_unknown_verdict(frame):
    with pytest.raises(ValueError):
        classify_urls(
            frame(PAGES, []), train_url_model(frame(LABELLED, [])), {"net/": "maybe"}
        )
