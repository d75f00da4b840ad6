"""Tests for WARC reading, writing and recovery. All archives are synthetic, and any corruption is deliberate."""

import gzip
import hashlib
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytobin.errors import StoreConflictError
from cytobin.llm import queries, warc
from cytobin.llm.statements import ARCHIVED_PAGES_SQL
from cytobin.llm.warc import (
    page_id_sql,
    read_archives,
    salvage_archives,
    write_archives,
)
from cytobin.llm.warc_records import (
    Gap,
    Record,
    ChunkedStream,
    format_record,
    salvage_records,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import random_text, run_sql, with_conflicting_columns
from tests.test_sources import mount_hadoop_path

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(fields, block or random_text(30, record_id).encode())


def summarize_archive(archive, **options):
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in salvage_records(pa.BufferReader(archive), **options)
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (
            b"noise WARC/1.1\r\n with a false start \x1f\x8b\x08" * 500,
            "no version line",
        ),
        (make_warc_record(1)[:40], "malformed header"),
        (
            make_warc_record(1).replace(b"Content-Length: ", b"Content-Length: -"),
            "malformed header",
        ),
        (
            make_warc_record(1).replace(b"Content-Length: ", b"Content-Length: 999"),
            "truncated record",
        ),
        (make_warc_record(1)[:-30], "wrong length"),
        (make_warc_record(1)[:-10] + b"?" + make_warc_record(1)[-9:], "wrong digest"),
        (gzip.compress(make_warc_record(1))[:-6] + b"broken", "corrupt member"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=range(8),
)
def test_corruption_yields_one_gap_between_valid_records(damaged, reason):
    before = gzip.compress(make_warc_record(0))
    after = make_warc_record(2) + gzip.compress(make_warc_record(3))
    assert summarize_archive(before + damaged + after) == [0, reason, 2, 3]
    assert list(salvage_records(pa.BufferReader(before + damaged + after)))[1] == Gap(
        len(before), len(damaged), reason
    )


def test_handles_eof_nested_records_and_size_limits():
    assert summarize_archive(b"") == []
    assert summarize_archive(
        make_warc_record(0) + gzip.compress(make_warc_record(1))[:-20]
    ) == [0, "truncated member"]
    assert summarize_archive(make_warc_record(0) + make_warc_record(1)[:30]) == [
        0,
        "unterminated header",
    ]
    assert summarize_archive(
        make_warc_record(0, make_warc_record(1) + gzip.compress(make_warc_record(2)))
    ) == [0]
    assert summarize_archive(
        gzip.compress(make_warc_record(0) + b"noise" + make_warc_record(1))
    ) == [0, "no version line", 1]
    gzip_bomb = gzip.compress(make_warc_record(0, bytes(10**6)))
    assert summarize_archive(
        gzip_bomb + make_warc_record(1), max_record_bytes=1000
    ) == ["oversized record", 1]


@pytest.mark.parametrize("level", [0, 1, 9])
@pytest.mark.parametrize("lost", [1, 8, 200, 20_000])
def test_truncated_single_member_gzip_yields_each_complete_record_once(level, lost):
    records = [make_warc_record(i) for i in range(500)]
    truncated = gzip.compress(b"".join(records), level)[:-lost]
    decompressed = zlib.decompressobj(wbits=31).decompress(truncated)
    complete_ids = [i for i, record in enumerate(records) if record in decompressed]
    assert len(complete_ids) > 300 and summarize_archive(truncated) == [
        *complete_ids,
        "truncated member",
    ]

    *_, last, gap = salvage_records(pa.BufferReader(truncated))
    assert gap.offset == last.offset + last.length == len(
        truncated
    ) - gap.length and gap.length < len(records[-1])
    appended_summary = summarize_archive(
        truncated + gzip.compress(make_warc_record(900))
    )
    assert [entry for entry in appended_summary if isinstance(entry, int)] == [
        *complete_ids,
        900,
    ]


def test_corrupt_gzip_member_drops_records_without_digest():
    record_without_digest = make_warc_record(1).replace(
        b"WARC-Block-Digest", b"X-Comment"
    )
    member = gzip.compress(make_warc_record(0) + record_without_digest)
    assert summarize_archive(member) == [0, 1]
    assert summarize_archive(member[:-6] + b"broken") == [0, "corrupt member"]


def test_large_gzip_member_is_read_with_bounded_memory():
    records = b"".join(make_warc_record(i, bytes(50_000)) for i in range(1000))
    archive = gzip.compress(records + bytes(50_000_000) + make_warc_record(1000), 0)
    tracemalloc.start()
    try:
        actual = summarize_archive(archive, max_record_bytes=60_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [*range(1000), "no version line", 1000] and peak < 10_000_000


@settings(deadline=None, database=None, max_examples=300)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 600), st.binary(max_size=20))
def test_recovers_intact_records_and_accounts_for_every_byte(
    compressed, start, num_deleted, noise
):
    parts = [
        gzip.compress(make_warc_record(i)) if compressed else make_warc_record(i)
        for i in range(6)
    ]
    intact_archive = b"".join(parts)
    archive = intact_archive[:start] + noise + intact_archive[start + num_deleted :]
    entries = list(salvage_records(pa.BufferReader(archive)))
    assert (
        list(
            salvage_records(
                ChunkedStream(
                    (archive[i : i + 7] for i in range(0, len(archive), 7)),
                    len(archive),
                )
            )
        )
        == entries
    )
    assert (
        b"".join(
            archive[entry.offset : entry.offset + entry.length] for entry in entries
        )
        == archive
    )
    recovered = {entry.payload for entry in entries if isinstance(entry, Record)}
    originals = [random_text(30, i).encode() for i in range(6)]
    assert (
        {payload for payload, part in zip(originals, parts) if part in archive}
        <= recovered
        <= set(originals)
    )


def test_edge_case_pages_round_trip_through_standard_gzip_files(spark, frame, out):
    large_html = "é" * 500
    huge_html = "0123456789abcdef" * 2**20
    rows = [
        (1, "http://a.test/\r\nWARC-Type: x é", large_html, "revisit", 9),
        (9, "http://a.test/", large_html, "response", None),
        (9, "http://a.test/", large_html, "response", None),
        (None, None, large_html, "revisit", 9),
        *((page_id, "", "x" * 999, "response", None) for page_id in (2, 3)),
        (-4, "http://a.test/" + "u" * 20_000, None, "response", None),
        (5, None, "\0\r\n\r\nWARC/1.1\r\n", "response", None),
        (6, None, huge_html, "response", None),
    ]
    write_archives(
        with_conflicting_columns(frame(PAGE_SCHEMA, [row[:3] for row in rows])),
        out,
        bytes_per_archive=2**20,
    )
    files = list(Path(out.path).glob("*.warc.gz"))
    assert len(files) > 1 and all(
        gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n") for file in files
    )

    entries = read_archives(spark, out.path)
    actual = entries.selectExpr(
        page_id_sql("record_id"),
        "record_type",
        page_id_sql("refers_to"),
        "payload_digest",
        "sha1(payload)",
    )
    digests = [hashlib.sha1((row[2] or "").encode()).hexdigest() for row in rows]
    expected = [
        (
            row[0],
            *row[3:],
            digest,
            digest if row[3] == "response" else hashlib.sha1().hexdigest(),
        )
        for row, digest in zip(rows, digests)
    ]
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)
    assert ("http://a.test/%0D%0AWARC-Type:%20x%20%C3%A9", 1000) in collect_sorted_rows(
        entries, "target_uri", "payload_bytes"
    )


def test_streams_large_archive_from_remote_file_system(spark, tmp_path):
    with open(tmp_path / "large.warc.gz", "wb") as archive:
        archive.writelines([gzip.compress(make_warc_record(0, bytes(2**20)), 0)] * 130)
    entries = read_archives(spark, mount_hadoop_path(spark, tmp_path))
    assert collect_sorted_rows(
        entries.groupBy("gap_reason", "payload_bytes").count()
    ) == [(None, 2**20, 130)]


def test_interrupted_write_is_not_read_as_complete(spark, frame, out, monkeypatch):
    def raise_interrupt(moves):
        raise KeyboardInterrupt

    monkeypatch.setattr(warc, "rename_files", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        write_archives(frame(PAGE_SCHEMA, [(1, None, "page")]), out)
    with pytest.raises(StoreConflictError, match="stopped early"):
        read_archives(spark, out.path)
    with pytest.raises(StoreConflictError, match="already exists"):
        write_archives(frame(PAGE_SCHEMA, []), out)


def test_reads_records_and_gaps_from_hidden_files_with_special_characters_in_name(
    spark, tmp_path, out, caplog
):
    first = gzip.compress(make_warc_record(0))
    second = gzip.compress(make_warc_record(1))
    (tmp_path / "_a b%20.warc.gz").write_bytes(first + second[:50] + first)
    (tmp_path / "empty.warc").write_bytes(b"")
    local, remote = (
        read_archives(spark, path).drop("path")
        for path in (str(tmp_path), mount_hadoop_path(spark, tmp_path))
    )
    assert (
        collect_sorted_rows(local) == collect_sorted_rows(remote) and local.count() == 3
    )
    assert collect_sorted_rows(
        local.filter("gap_reason IS NOT NULL"), "offset", "length"
    ) == [(len(first), 50)]

    assert (
        collect_sorted_rows(salvage_archives(str(tmp_path), out), "record_id")
        == [("<urn:test:0>",)] * 2
    )
    quarantined = out.latest().read(
        "quarantine.tsv", "path string, offset int, length int, gap_reason string"
    )
    assert (
        collect_sorted_rows(quarantined, "offset", "length") == [(len(first), 50)]
        and "50 bytes in 1 gaps" in caplog.text
    )


def test_archived_pages_handles_empty_input(spark, frame, data_dir):
    assert (
        queries.archived_pages(spark, data_dir(pages=frame(PAGE_SCHEMA, []))).collect()
        == []
    )


def test_archived_pages_matches_reference_sql_with_duplicate_pages(
    spark, small_dir, data_dir
):
    pages = queries.read_table(spark, small_dir, "pages")
    pages = pages.selectExpr(
        "page_id", "url", "if(page_id % 3 = 0, repeat('<p>', 400), html) AS html"
    )
    expected = run_sql(ARCHIVED_PAGES_SQL, pages=pages.toArrow())
    assert_same_rows(queries.archived_pages(spark, data_dir(pages=pages)), expected)
