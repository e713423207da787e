"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

MAX_RECORD_BYTES = 512 << 20
BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES, _STEP_BYTES, _WINDOW_BYTES = 256 << 10, 16 << 10, 4 << 20

_Read = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Record:
    """A valid record located between archive offsets ``offset`` and ``end``. Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range in which no valid record starts, with the reason validation failed at its first byte."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block's digest and length."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as ``sha1:<Base32>`` for a WARC header."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest_field: str) -> tuple[str, bytes | None]:
    """Parse a Base32 or hexadecimal digest field into its algorithm and value. The value is ``None`` if malformed."""
    algorithm, _, value = digest_field.upper().partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        is_hex = len(value) in (40, 64)
        return algorithm, (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8))
        )
    except ValueError:
        return algorithm, None


def scan_archive(
    archive: pa.NativeFile,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[Record | Gap]:
    """Yield the records and gaps that begin in ``[start, stop)`` in an archive of gzip members or plain records.

    Validates each member's checksum and length, and each record's version line, mandatory fields, length, terminator
    and block digest. After a failure, the scan resumes at the next byte rather than the corrupt record's declared
    end, and tries every gzip header and version line until one is valid. Two records are held in memory at a time.

    A multi-record member is scanned the same way during decompression, so it can be any size. A gap inside it reports
    the member's offset, with its own length and position in decompressed bytes. If the member itself is truncated or
    corrupt, the preceding records are kept, unless there is just one: only the member's checksum could fully verify it.
    """
    read = _buffered_reader(archive)
    stop = archive.size() if stop is None else stop
    offset, pending_gap = start, None
    while (record_start := offset) < stop:
        try:
            for entry in _read_records_at(read, record_start, max_record_bytes):
                if pending_gap:
                    yield Gap(
                        pending_gap[0], record_start - pending_gap[0], pending_gap[1]
                    )
                yield entry
                offset, pending_gap = (
                    entry.end if isinstance(entry, Record) else offset
                ), None
        except _CorruptRecordError as error:
            pending_gap = pending_gap or (offset, str(error))
            offset = _find_next_start(read, max(offset, record_start + 1), stop)
    if pending_gap and pending_gap[0] < stop:
        yield Gap(pending_gap[0], stop - pending_gap[0], pending_gap[1])


def _buffered_reader(archive: pa.NativeFile) -> _Read:
    """Return a function that reads by offset and length, buffering filesystem reads in large chunks."""
    size, buffer_start, buffer = archive.size(), 0, b""

    def read(at: int, length: int) -> bytes:
        nonlocal buffer_start, buffer
        if at >= size:
            return b""
        if at < buffer_start or min(at + length, size) > buffer_start + len(buffer):
            buffer_start, buffer = at, archive.read_at(
                min(max(length, _WINDOW_BYTES), size - at), at
            )
        return buffer[at - buffer_start : at - buffer_start + length]

    return read


def _find_next_start(read: _Read, at: int, stop: int) -> int:
    for chunk_start in range(at, stop, _STEP_BYTES):
        if match := _RECORD_START_PATTERN.search(
            read(chunk_start, _STEP_BYTES + _MAX_MARKER_BYTES)
        ):
            return chunk_start + match.start()
    return stop


def _read_records_at(
    read: _Read, at: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the record or gzip member contents at offset ``at``. May raise :class:`_CorruptRecordError` midway."""
    if read(at, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        fields, block, end = _parse_record(read, at, max_record_bytes)
        yield Record(at, end, fields, block)
        return
    # Buffer the latest record and its adjacent gaps until the end of the member's valid data is known.
    member, pending, n_records, valid_bytes = _GzipMember(read, at), [], 0, 0
    for entry in member.scan(max_record_bytes):
        if isinstance(entry, Record):
            if n_records:
                yield from _with_member_offsets(pending, at, member.end)
                pending = []
            n_records, valid_bytes = n_records + 1, entry.end
        pending.append(entry)
    if not n_records or member.failure and n_records == 1:
        raise _CorruptRecordError(
            member.failure or next((gap.reason for gap in pending), "empty gzip member")
        )
    if not member.failure:
        yield from _with_member_offsets(pending, at, member.end)
        return
    yield from _with_member_offsets(
        pending[:1], at, _GzipMember(read, at).end_of(valid_bytes)
    )
    raise _CorruptRecordError(member.failure)


def _with_member_offsets(
    entries: list[Record | Gap], offset: int, end: int
) -> Iterator[Record | Gap]:
    for entry in entries:
        if isinstance(entry, Record):
            yield Record(offset, end, entry.fields, entry.block)
        else:
            yield Gap(
                offset, entry.length, f"{entry.reason} at inflated byte {entry.offset}"
            )


class _GzipMember:
    """A lazily decompressed gzip member. ``end`` is the archive offset consumed so far."""

    def __init__(self, read: _Read, at: int) -> None:
        self.end, self.failure = at, None
        self._archive = read
        self._inflater = zlib.decompressobj(wbits=31)
        self._step = _STEP_BYTES
        self._start, self._window = 0, bytearray()

    def scan(self, max_record_bytes: int) -> Iterator[Record | Gap]:
        """Yield the member's records and gaps, with offsets into the decompressed content."""
        offset, pending_gap = 0, None
        while lookahead := self._from(offset):
            try:
                fields, block, end = _parse_record(self._read, offset, max_record_bytes)
            except _CorruptRecordError as error:
                pending_gap, match = pending_gap or (
                    offset,
                    str(error),
                ), _VERSION_LINE.search(lookahead, 1)
                offset += (
                    match.start()
                    if match
                    else min(len(lookahead), _STEP_BYTES - _MAX_MARKER_BYTES)
                )
                continue
            if pending_gap:
                yield Gap(pending_gap[0], offset - pending_gap[0], pending_gap[1])
            yield Record(offset, end, fields, block)
            offset, pending_gap = end, None
        if pending_gap:
            yield Gap(pending_gap[0], offset - pending_gap[0], pending_gap[1])

    def end_of(self, n_bytes: int) -> int:
        """Return the archive offset reached after decompressing the first ``n_bytes`` of content."""
        for offset in range(0, n_bytes, _STEP_BYTES):
            self._from(offset, min(_STEP_BYTES, n_bytes - offset))
        return self.end

    def _from(self, at: int, length: int = _STEP_BYTES) -> bytes:
        """Read from offset ``at``, discarding the buffered bytes before it."""
        del self._window[: at - self._start]
        self._start = at
        return self._read(at, length)

    def _read(self, at: int, length: int) -> bytes:
        at -= self._start
        while (missing_bytes := at + length - len(self._window)) > 0 and not (
            self._inflater.eof or self.failure
        ):
            self._inflate(missing_bytes)
        return bytes(self._window[at : at + length])

    def _inflate(self, max_length: int) -> None:
        compressed = self._archive(self.end, self._step)
        inflater = self._inflater
        snapshot = self._inflater.copy()
        try:
            content = inflater.decompress(compressed, max_length)
        except zlib.error:
            # An error discards the whole chunk's output, so restore the snapshot and retry with smaller chunks.
            self._inflater, self._step = snapshot, self._step // 2
            self.failure = None if self._step else "corrupt gzip member"
            return
        self._window += content
        self.end += len(compressed) - len(
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        if not (compressed or content or inflater.eof):
            self.failure = "truncated gzip member"


def _parse_record(
    read: _Read, at: int, max_record_bytes: int
) -> tuple[dict[str, str], bytes, int]:
    header = read(at, _STEP_BYTES)
    if not _VERSION_LINE.match(header):
        raise _CorruptRecordError("no version line")
    header, terminator, _ = (
        header if BLANK_LINE in header else read(at, _MAX_HEADER_BYTES)
    ).partition(BLANK_LINE)
    lines = [
        line.partition(":")
        for line in re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))[1:]
    ]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    # A second version line means that this header was truncated and runs into the next record.
    if (
        not terminator
        or _VERSION_LINE.search(header, 1)
        or not all(name in fields for name in _MANDATORY_FIELDS)
    ):
        raise _CorruptRecordError("broken header")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("broken header")
    start = at + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    if length > max_record_bytes:
        raise _CorruptRecordError("record too large")
    if read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    block = read(start, length)
    algorithm, digest = parse_digest(fields.get("warc-block-digest", ""))
    if (
        algorithm in ("sha1", "sha256")
        and hashlib.new(algorithm, block).digest() != digest
    ):
        raise _CorruptRecordError("wrong digest")
    return fields, block, start + length + len(BLANK_LINE)
