"""Write WARC 1.1 records (ISO 28500) and recover intact records from corrupt archives."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice

import pyarrow as pa

MAX_RECORD_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 2**24
_FIRST_READ_BYTES = 2**12
_READ_BYTES = 2**16

# Members up to this size are buffered during validation. Larger ones are decompressed again when read.
_MAX_BUFFERED_MEMBER_BYTES = 2**22


class _CorruptDataError(Exception):
    """Raised when validation fails. The message becomes `Gap.reason`."""


@dataclass(frozen=True)
class Record:
    """An intact record. `offset` and `length` give the byte range of the file that contains it."""

    offset: int
    length: int
    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A quarantined byte range of the file, with the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class ChunkedStream:
    """A byte stream of known size that loads chunks lazily and buffers them until `forget_before` releases them."""

    def __init__(self, pieces: Iterator[bytes], size: int) -> None:
        self._pieces = pieces
        self._size = size
        self._held = bytearray()
        self._start = 0

    def size(self) -> int:
        return self._size

    def read_at(self, nbytes: int, position: int) -> bytes:
        while self._start + len(self._held) < min(position + nbytes, self._size):
            self._held += next(self._pieces)
        return bytes(
            memoryview(self._held)[
                position - self._start : position - self._start + nbytes
            ]
        )

    def forget_before(self, position: int) -> None:
        del self._held[: position - self._start]
        self._start = position


class _InflatedContent(ChunkedStream):
    """The decompressed content of a gzip member."""


_Source = pa.NativeFile | ChunkedStream


class _GzipMember:
    """The gzip member at `offset`, which decompresses to `size` bytes when read up to file offset `stop`.

    Decompression stops at the end of the member, at corrupt data (reported in `damage`), or just before the output
    reaches `up_to` bytes. The last two positions are exact only if they come after `bytewise_from`.
    """

    def __init__(
        self,
        source: _Source,
        offset: int,
        bytewise_from: float = math.inf,
        up_to: float = math.inf,
    ):
        self._source = source
        self._bytewise_from = bytewise_from
        self._kept = []
        self.offset = offset
        self.stop = offset
        self.size = 0
        self.damage = None
        try:
            for chunk, position in self._inflate():
                if self.size + len(chunk) >= up_to:
                    break
                self.size = self.size + len(chunk)
                self.stop = position
                if self.size <= _MAX_BUFFERED_MEMBER_BYTES:
                    self._kept.append(chunk)
        except _CorruptDataError as error:
            self.damage = str(error)

    def content(self) -> _InflatedContent:
        chunks = (
            self._kept
            if self.size <= _MAX_BUFFERED_MEMBER_BYTES
            else (chunk for chunk, _ in self._inflate())
        )
        return _InflatedContent(iter(chunks), self.size)

    def _inflate(self) -> Iterator[tuple[bytes, int]]:
        decompressor = zlib.decompressobj(wbits=31)
        position = self.offset
        read_size = _FIRST_READ_BYTES
        while not decompressor.eof:
            if not (
                compressed := self._source.read_at(
                    read_size if position < self._bytewise_from else 1, position
                )
            ):
                raise _CorruptDataError("truncated member")
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error as error:
                raise _CorruptDataError("corrupt member") from error
            position = position + len(compressed) - len(decompressor.unused_data)
            read_size = _READ_BYTES
            yield chunk, position


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def digest_to_hex(digest: str) -> str | None:
    """Convert a Base32 or Base16 digest field to lowercase hex, or return `None` if it is neither."""
    value = digest.partition(":")[2].rstrip("=")
    try:
        if len(value) in (40, 64, 128) or (
            len(value) == 32 and digest.lower().startswith("md5")
        ):
            return bytes.fromhex(value).hex()
        return (
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
            or None
        )
    except ValueError:
        return None


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest to the header `fields`."""
    computed_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **computed_fields}.items()
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, _BLANK_LINE])


def salvage_records(
    source: _Source, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the intact records and gaps in an archive of uncompressed records or gzip members.

    A member must decompress with a valid checksum. A record must have a version line, well-formed mandatory
    fields, its declared length, a closing blank line and matching digests. After a validation failure, reading
    resumes at the next valid member or record, and the skipped bytes are reported as a single gap.

    A member may contain many records, e.g. when the whole file was compressed at once. If it decompresses,
    corruption inside it is reported as a gap spanning the member, alongside its intact records. Otherwise, only
    records verified by their block digests are recovered, and the gap starts after the last of them. A member is
    validated before it is read, so a `ChunkedStream` buffers its compressed bytes in the meantime.
    """
    return _scan_archive(source, max_record_bytes)


def _scan_archive(source: _Source, max_record_bytes: int) -> Iterator[Record | Gap]:
    position, size, gap = 0, source.size(), None
    while position < size:
        if isinstance(source, ChunkedStream):
            source.forget_before(position)
        try:
            if (
                not isinstance(source, _InflatedContent)
                and source.read_at(len(_GZIP_MAGIC), position) == _GZIP_MAGIC
            ):
                entries, length, failure_reason = _read_member(
                    source, position, max_record_bytes
                )
            else:
                record = _read_record(source, position, max_record_bytes)
                entries, length, failure_reason = [record], record.length, None
        except _CorruptDataError as error:
            gap = gap or Gap(position, 0, str(error))
            position = _find_resync_offset(source, position + 1)
            continue
        if gap:
            yield replace(gap, length=position - gap.offset)
        yield from entries
        position += length
        gap = Gap(position, 0, failure_reason) if failure_reason else None
    if gap:
        yield replace(gap, length=size - gap.offset)


def _find_resync_offset(source: _Source, position: int) -> int:
    for start in range(position, source.size(), _FIRST_READ_BYTES):
        if isinstance(source, ChunkedStream):
            source.forget_before(start)
        if match := _RESYNC_PATTERN.search(
            source.read_at(_FIRST_READ_BYTES + len(b"WARC/1.1\r\n"), start)
        ):
            return start + match.start()
    return source.size()


def _read_member(
    source: _Source, offset: int, max_record_bytes: int
) -> tuple[Iterator[Record | Gap], int, str | None]:
    """Return a gzip member's entries (possibly none), its compressed length and its failure reason, if any."""
    member = _GzipMember(source, offset)
    if member.damage:
        entries, stop = _recover_records(source, member, max_record_bytes)
    else:
        scanner = _scan_archive(member.content(), max_record_bytes)
        # Gaps are never consecutive, so if the member has any records, one is among the first two entries.
        first_entries = list(islice(scanner, 2))
        if first_entries and not any(
            isinstance(entry, Record) for entry in first_entries
        ):
            raise _CorruptDataError(first_entries[0].reason)
        entries, stop = chain(first_entries, scanner), member.stop
    return (
        (replace(entry, offset=offset, length=stop - offset) for entry in entries),
        stop - offset,
        member.damage,
    )


def _recover_records(
    source: _Source, corrupt_member: _GzipMember, max_record_bytes: int
) -> tuple[Iterator[Record], int]:
    """Return a corrupt member's digest-verified records and the file offset where the last one ends."""
    member = _GzipMember(
        source, corrupt_member.offset, bytewise_from=corrupt_member.stop
    )

    def iter_verified_records() -> Iterator[Record]:
        # Skip a record that fills its member: the corruption may be in its header, which no digest covers.
        for entry in _scan_archive(member.content(), max_record_bytes):
            if isinstance(entry, Record) and entry.length < member.size:
                if _digest_algorithm(entry.fields.get("warc-block-digest")):
                    yield entry

    if not (
        end := max(
            (record.offset + record.length for record in iter_verified_records()),
            default=0,
        )
    ):
        raise _CorruptDataError(corrupt_member.damage)
    approx_stop = _GzipMember(source, member.offset, up_to=end).stop
    return (
        iter_verified_records(),
        _GzipMember(source, member.offset, bytewise_from=approx_stop, up_to=end).stop,
    )


def _read_header(source: _Source, offset: int) -> tuple[dict[str, str], int]:
    """Return the header fields, keyed by lowercase name, and the offset of the content block."""
    buffer = source.read_at(_FIRST_READ_BYTES, offset)
    if not (version := _VERSION_LINE.match(buffer)):
        raise _CorruptDataError("no version line")
    while (end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) >= min(_MAX_HEADER_BYTES, source.size() - offset):
            raise _CorruptDataError("unterminated header")
        buffer = source.read_at(4 * len(buffer), offset)
    unfolded = (
        buffer[version.end() : end]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")]
    names = [match[1].lower() for match in matches if match]
    # A truncated header runs into the next record's header, which produces duplicate fields.
    if len(names) < len(matches) or any(
        names.count(name) != 1 for name in _MANDATORY_FIELDS
    ):
        raise _CorruptDataError("malformed header")
    return {
        name: match[2].strip() for name, match in zip(names, matches)
    }, offset + end + len(_BLANK_LINE)


def _read_record(source: _Source, offset: int, max_record_bytes: int) -> Record:
    fields, start = _read_header(source, offset)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("malformed header")
    stop = start + int(fields["content-length"])
    if stop + len(_BLANK_LINE) > source.size():
        raise _CorruptDataError("truncated record")
    if stop - start > max_record_bytes:
        raise _CorruptDataError("oversized record")
    if source.read_at(len(_BLANK_LINE), stop) != _BLANK_LINE:
        raise _CorruptDataError("wrong length")
    http_headers = b""
    payload = source.read_at(stop - start, start)
    _check_digest(fields.get("warc-block-digest"), payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    # For revisit records and transfer-encoded bodies, the payload digest does not describe the stored bytes.
    is_verbatim = (
        fields["warc-type"] in ("response", "resource")
        and b"transfer-encoding" not in http_headers.lower()
    )
    if is_verbatim and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return Record(
        offset, stop + len(_BLANK_LINE) - offset, fields, http_headers, payload
    )


def _digest_algorithm(digest: str | None) -> str | None:
    algorithm = (digest or "").partition(":")[0].lower().replace("-", "")
    return algorithm if algorithm in _DIGEST_ALGORITHMS else None


def _check_digest(digest: str | None, data: bytes) -> None:
    if (algorithm := _digest_algorithm(digest)) and hashlib.new(
        algorithm, data
    ).hexdigest() != digest_to_hex(digest):
        raise _CorruptDataError("wrong digest")
