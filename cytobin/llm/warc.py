"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

import hashlib
import logging
import math
import re
import string
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.errors import StoreConflictError, raise_if_any
from cytobin.functions.paths import parent_folder, has_suffix
from cytobin.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    iter_chunks,
    map_chunks,
    with_salted_aggregates,
)
from cytobin.llm.storage import materialize_table
from cytobin.llm.warc_records import (
    Gap,
    Record,
    ChunkedStream,
    digest_to_hex,
    format_record,
    format_sha1_digest,
    salvage_records,
)
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.preferences import eager_shuffle_cleanup
from cytobin.sources.file_tasks import read_blocks, rename_files
from cytobin.sources.folders import COMPLETE_MARKER, Folder, temporary_folder
from cytobin.sources.raw_files import walk_files

log = logging.getLogger(__name__)

ARCHIVE_EXTENSIONS = (".warc", ".warc.gz")

# A folder with this marker is only readable once it also has the completion marker.
STARTED_MARKER = "_STARTED"

_BYTES_PER_TASK = 32 * 2**20

_ENTRY_SCHEMA = (
    "path string, offset bigint, length bigint, gap_reason string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, "
    "fields map<string, string>, http_headers binary, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 1000,
    bytes_per_archive: int = 32 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new `folder`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: every row with the payload's highest page id becomes a response record, and the rest become
    revisit records. Null ids sort lowest. A null URL becomes `about:invalid`, and invalid URI characters are
    percent-encoded. Each archive holds about `bytes_per_archive` before compression. If the job is
    interrupted, `read_archives` rejects the folder.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "unhex(sha1(payload)) AS digest", "xxhash64(page_id) AS page")
    if folder.exists():
        raise StoreConflictError(f"{folder.path} already exists")
    folder.write_text(STARTED_MARKER, "")
    with temporary_folder(spark) as temp_dir, eager_shuffle_cleanup(spark):
        digests = materialize_table(
            payloads.selectExpr("page_id", "page", "digest", "length(payload) AS size"),
            temp_dir,
        )
        candidates = digests.filter(F.col("size") >= min_revisit_bytes)
        duplicates = with_salted_aggregates(
            candidates,
            "digest",
            "page",
            having="copies > 1",
            copies="sum(1)",
            original="max(page_id)",
        )
        revisits = (
            duplicates.filter("NOT page_id <=> original")
            .select("page", "digest", "original")
            .distinct()
        )
        records = payloads.join(
            materialize_table(revisits, temp_dir), ["page", "digest"], "left"
        )
        members = map_chunks(
            records,
            "payload",
            partial(_build_gzip_members, f"{date:%Y-%m-%dT%H:%M:%SZ}"),
            "member binary",
        )
        avg_record_bytes = (digests.agg(F.avg("size")).first()[0] or 0) + 512
        # Spark's text writer preserves raw bytes and commits files safely. `lineSep` supplies each member's last byte.
        writer = (
            members.selectExpr("string(member)")
            .write.mode("append")
            .option("lineSep", "\0")
        )
        writer.option(
            "maxRecordsPerFile", math.ceil(bytes_per_archive / avg_record_bytes)
        ).text(folder.path, "none")
    part_files = walk_files(spark, folder.path).filter(has_suffix("location", ".txt"))
    renames = part_files.select(
        "location", F.regexp_replace("location", r"\.txt\z", ".warc.gz").alias("target")
    )
    rename_files(renames.repartition(spark.sparkContext.defaultParallelism, "location"))
    folder.write_text(COMPLETE_MARKER, "")


def read_archives(
    spark: SparkSession, path: str, endings: Sequence[str] = ARCHIVE_EXTENSIONS
) -> DataFrame:
    """Return one row per intact record or quarantined gap (corrupt byte range) in the archives under `path`.

    Every row has the file's `path` and an `offset` and `length` within it. Gaps add only `gap_reason`,
    which is null for records. `payload_bytes` and the hex `payload_digest` describe the full payload, even
    for revisit records, whose own `payload` is empty. Empty files produce no rows. Archives of any size or
    name, including hidden files, are streamed from any file system that the session can access.
    """
    files = walk_files(spark, path)
    started, complete = (
        files.filter(has_suffix("location", f"/{marker}")).select(
            parent_folder("location").alias("folder")
        )
        for marker in (STARTED_MARKER, COMPLETE_MARKER)
    )
    raise_if_any(
        started.subtract(complete),
        "archives are being written, or their job stopped early",
        StoreConflictError,
    )
    largest_first = [F.desc("size_bytes"), "location"]
    archive_files = files.filter(has_suffix("location", *endings))
    archives = add_row_index(
        archive_files, largest_first, "archive_no", total="coalesce(sum(size_bytes), 0)"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(archives.rows, archives.totals["total"] // _BYTES_PER_TASK),
    )
    blocks = read_blocks(
        archives.table.repartitionById(
            num_partitions, F.expr(f"int(archive_no % {num_partitions})")
        )
    )
    return blocks.drop("offset").mapInArrow(
        partial(_read_entry_batches, arrow_schema(_ENTRY_SCHEMA)), _ENTRY_SCHEMA
    )


def salvage_archives(
    path: str, out: Folder, endings: Sequence[str] = ARCHIVE_EXTENSIONS
) -> DataFrame:
    """Publish the intact records of the archives below `path`, with a log of the gaps in `quarantine.tsv`.

    Returns the records as read back. Each archive is read once.
    """
    with out.publish() as output_dir:
        entries = materialize_table(
            read_archives(out.spark, path, endings), output_dir, "entries"
        )
        gaps = entries.filter("gap_reason IS NOT NULL").select(
            "path", "offset", "length", "gap_reason"
        )
        num_gaps, gap_bytes = (
            output_dir.write("quarantine.tsv", gaps)
            .agg(F.count("*"), F.sum("length"))
            .first()
        )
    if num_gaps:
        log.warning(
            "quarantined %d bytes in %d gaps; they are listed in %s",
            gap_bytes,
            num_gaps,
            output_dir.path,
        )
    return entries.filter("gap_reason IS NULL").drop("gap_reason")


def page_id_sql(record_id: str) -> str:
    """Return SQL that extracts the page id from a `write_archives` record id, or null for any other id."""
    return f"try_cast(regexp_extract({record_id}, '^<urn:page:(-?[0-9]+):') AS bigint)"


def _format_record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{digest.hex()}>"


def _build_gzip_members(date: str, rows: pa.RecordBatch) -> Columns:
    """Serialize each page's WARC record as a gzip member, omitting the trailing zero byte."""
    members = []
    columns = (
        rows[name].to_pylist()
        for name in ("page_id", "url", "payload", "digest", "original")
    )
    for page_id, url, payload, digest, original_id in zip(*columns):
        fields = {
            "WARC-Type": "response" if original_id is None else "revisit",
            "WARC-Record-ID": _format_record_id(page_id, digest),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:invalid", safe=string.punctuation),
            "WARC-Payload-Digest": format_sha1_digest(digest),
            "Content-Type": "application/http; msgtype=response",
        }
        if original_id is not None:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _format_record_id(original_id, digest),
            }
        block = _HTTP_HEADERS % len(payload) + (payload if original_id is None else b"")
        member = zlib.compress(format_record(fields, block), level=3, wbits=31)
        # A gzip member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member.
        members.append(
            (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]
        )
    return {"member": members}


def _entry_to_row(entry: Record | Gap) -> dict:
    byte_range = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return {**byte_range, "gap_reason": entry.reason}
    fields, size = entry.fields, len(entry.payload)
    if fields["warc-type"] == "revisit":
        match = _CONTENT_LENGTH_PATTERN.search(entry.http_headers)
        size = int(match[1]) if match else None
        digest = digest_to_hex(fields.get("warc-payload-digest", ""))
    else:
        digest = hashlib.sha1(entry.payload).hexdigest()
    return {
        **byte_range,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "fields": fields,
        "http_headers": entry.http_headers,
        "payload": entry.payload,
    }


def _read_entry_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice].to_pydict().values()
        for batch in batches
        for row_slice in iter_chunks(batch["data"])
    )
    rows, buffered_bytes = [], 0
    for (path, file_size), blocks in groupby(
        (block for chunk in chunks for block in zip(*chunk)), itemgetter(0, 1)
    ):
        for entry in salvage_records(
            ChunkedStream(map(itemgetter(2), blocks), file_size)
        ):
            rows.append({"path": path, **_entry_to_row(entry)})
            buffered_bytes += 512 + len(rows[-1].get("payload", b""))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
