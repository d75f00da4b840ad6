"""Synthetic text generators and edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa

DOC_SCHEMA = "doc_id bigint, text string"


def random_words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    words = random_words(count, seed, letters)
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, count, 20)
    )


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(words)
    for new_word in random_words(num_edits, -seed - 1_000_000):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, edited[index]]]
        )
    return edited


LONG_TEXT = random_text(180_000, 900)
DUPLICATE_TEXT = random_text(100, 901)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\x0b\x0c "),
    (4, "one"),
    (5, "\0 日本語 😀\u00a0x \u2028 É"),
    (6, LONG_TEXT),
    (7, DUPLICATE_TEXT),
    (7, DUPLICATE_TEXT),
    (8, DUPLICATE_TEXT),
    (9, random_text(100, 902)),
    (9, random_text(100, 903)),
    (None, random_text(100, 904)),
    (None, None),
    (-(2**63), random_text(100, 905)),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "version",
    "kept",
    "score",
    "salt",
    "group",
    "label",
    "data",
    "spans",
    "start",
    "length",
    "offset",
    "piece",
    "ids",
    "n_words",
    "failed_bits",
    "component_id",
    "host",
    "verdict",
    "features",
    "digest",
    "a.b",
)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
