"""Executor-side functions that decompress archives and parse records inside Spark tasks.

All data is streamed in bounded chunks. The module imports nothing from the package and is pickled
by value with each task, so the library does not need to be installed on executors.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import struct
import sys
import time
import urllib.parse
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle

CHUNK_BYTES = 1 << 20
# As UTF-8, Latin-1 text of this size can reach the 2 GiB limit for a single value in Arrow and Spark.
MAX_RECORD_BYTES = 1 << 30

# Matches one record including its line feed, or else the incomplete remainder of the text. A quote
# opens a quoted field only at the start of a field; anywhere else it is a literal character.
_RECORD_PATTERN = re.compile(
    rb"""( [^"\n]*+ (?: (?: (?<![^;\n]) " [^"]*+ (?: "" [^"]*+ )*+ " | (?<=[^;\n]) " ) [^"\n]*+ )*+ \n ) | .+""",
    re.VERBOSE | re.DOTALL,
)
# The csv module treats a bare carriage return as a record terminator, but this format does not.
# It is replaced with a placeholder outside Latin-1 while a block is parsed.
_BARE_CR_PATTERN = re.compile("\r(?!\n)")
_CR_PLACEHOLDER = "\ue00d"
_MAY_PRECEDE_QUOTE = np.isin(np.arange(256), list(b';\n"'))
_SUMMARY_FIELDS = {"tally": pa.int64(), "seconds": pa.float64(), "error": pa.string()}
_BLOCK_TYPE = pa.struct({"first_record": pa.int64(), "text": pa.binary()})
_PARSE_STATE_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "open": pa.bool_()}
)

# Exceptions raised by zipfile and its codecs for a corrupt, encrypted or unsupported archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Batches = Iterable[pa.RecordBatch]


class OverlongRecord(ValueError):
    """Raised when a record exceeds ``MAX_RECORD_BYTES``, which in practice indicates an unclosed quote."""


class _Block(NamedTuple):
    """A block of complete records from one archive, or the ``error`` that aborted the read."""

    block: int
    first_record: int
    text: bytes
    seconds: float
    error: str | None


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{urllib.parse.quote(path, '/:@')}"
    )


def _open(source: bytes | str) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    filesystem, path = resolve_filesystem(source)
    return filesystem.open_input_file(path)


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def iter_rows(batches: Batches, *payload_columns: str) -> Iterator[tuple]:
    """Yield each row as a single-row batch of its non-payload columns, followed by its payload values."""
    for batch in batches:
        passthrough = batch.drop_columns(list(payload_columns))
        for row_index in range(batch.num_rows):
            yield passthrough.slice(row_index, 1), *(
                batch[name][row_index].as_py() for name in payload_columns
            )


def iter_payloads(batch: pa.RecordBatch, *payload_columns: str) -> Iterator[tuple]:
    """Iterate over the values of ``payload_columns``, copying only one row at a time."""
    return zip(*((value.as_py() for value in batch[name]) for name in payload_columns))


def append_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(name, values)
    return batch


def extend(row: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Repeat ``row`` to match the length of the new ``columns`` and append them."""
    return append_columns(
        row.take(np.zeros(len(next(iter(columns.values()))), np.int64)), **columns
    )


def _get_first_entry(archive: zipfile.ZipFile) -> zipfile.ZipInfo:
    if not archive.infolist():
        raise zipfile.BadZipFile("the archive has no member")
    return archive.infolist()[0]


def _get_verified_size(archive: zipfile.ZipFile) -> int:
    """Return the first member's actual uncompressed size. Reads it in full, so any corruption raises an error."""
    entry = _get_first_entry(archive)
    with archive.open(entry) as member:
        if entry.file_size > MAX_RECORD_BYTES:
            return sum(
                len(block) for block, _ in _iter_record_blocks(member, CHUNK_BYTES)
            )
        return sum(map(len, iter(partial(member.read, CHUNK_BYTES), b"")))


@contextmanager
def _open_first_member(source: bytes | str, check_first: bool) -> Iterator[BinaryIO]:
    """Open the first member of a ZIP file, verifying it beforehand if ``check_first`` is set."""
    with _open(source) as file, zipfile.ZipFile(file) as archive:
        if check_first:
            _get_verified_size(archive)
        with archive.open(_get_first_entry(archive)) as member:
            yield member


def _find_paired_quotes(data: np.ndarray) -> np.ndarray | None:
    """Return the quote offsets if every opening quote starts a field or is an escaped quote, else None.

    When that holds, the parity of the preceding quotes determines whether a byte is quoted.
    ``data`` must start with a line feed.
    """
    quote_offsets = np.flatnonzero(data == ord('"'))
    return (
        quote_offsets
        if _MAY_PRECEDE_QUOTE[data[quote_offsets[::2] - 1]].all()
        else None
    )


def _find_record_ends(block: bytes) -> np.ndarray:
    """Return the offset after each unquoted line feed.

    This is the only step that cannot be parallelized across tasks for a large archive. Counting quotes
    is four times faster than the regex.
    """
    data = np.frombuffer(b"\n" + block, np.uint8)
    if (quote_offsets := _find_paired_quotes(data)) is not None:
        line_feeds = np.flatnonzero(data == ord("\n"))[1:]
        return line_feeds[np.searchsorted(quote_offsets, line_feeds) % 2 == 0]
    return np.cumsum(
        [len(record) for record in _RECORD_PATTERN.findall(block) if record],
        dtype=np.int64,
    )


def _non_empty_line_mask(block: bytes, record_ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-empty lines delimited by ``record_ends``."""
    lengths = np.diff(record_ends, prepend=0)
    return ~(
        (lengths == 1)
        | (lengths == 2)
        & (np.frombuffer(block, np.uint8)[record_ends - lengths] == ord("\r"))
    )


def _count_records(block: bytes, record_ends: np.ndarray) -> int:
    return int(np.count_nonzero(_non_empty_line_mask(block, record_ends)))


def _iter_record_blocks(
    text: BinaryIO, block_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield blocks aligned to record boundaries with their record counts. The last block always reports 0."""
    block = text.read(block_bytes)
    # Grow the read size with the buffer so that scanning a very long record takes linear time.
    while next_chunk := text.read(max(block_bytes, len(block) - block_bytes)):
        record_ends = _find_record_ends(block)
        if len(record_ends):
            yield block[: record_ends[-1]], _count_records(block, record_ends)
            block = block[record_ends[-1] :]
        elif len(block) > MAX_RECORD_BYTES:
            raise OverlongRecord(f"no record ends within {MAX_RECORD_BYTES} bytes")
        block += next_chunk
    yield block, 0


def _iter_archive_blocks(
    source: bytes | str | None, error: str | None, block_bytes: int, check_first: bool
) -> Iterator[_Block]:
    start_time = time.monotonic()
    block_index = 0
    first_record = 1
    if source is None:
        yield _Block(block_index, first_record, b"", 0.0, error or "nothing to read")
        return
    try:
        with _open_first_member(source, check_first) as member:
            for block, record_count in _iter_record_blocks(member, block_bytes):
                yield _Block(
                    block_index,
                    first_record,
                    block,
                    time.monotonic() - start_time,
                    None,
                )
                start_time, block_index, first_record = (
                    time.monotonic(),
                    block_index + 1,
                    first_record + record_count,
                )
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        # A failure after emitting blocks of a verified archive is a storage error: let Spark retry the task.
        if block_index and check_first:
            raise
        yield _Block(
            block_index,
            first_record,
            b"",
            time.monotonic() - start_time,
            format_error(exc),
        )


def _build_block_batch(
    file_metadata: pa.RecordBatch, buffered_blocks: list[tuple[int, _Block]]
) -> pa.RecordBatch:
    row_indices, blocks = zip(*buffered_blocks)
    dtypes = pa.int64(), pa.int64(), pa.binary(), pa.float64(), pa.string()
    return append_columns(
        file_metadata.take(list(row_indices)),
        **dict(zip(_Block._fields, map(pa.array, zip(*blocks), dtypes))),
    )


def cut_blocks(
    batches: Batches, block_bytes: int, check_first: bool = True
) -> Iterator[pa.RecordBatch]:
    """Explode ``source`` (an archive's bytes or URI) into blocks of decompressed text.

    A missing or unreadable archive produces one empty block with an ``error``. Without ``check_first``
    the archive is decompressed only once, so the error block may follow other blocks and invalidates them.
    Per-batch overhead dominates for small archives, so blocks are buffered until they fill a chunk.
    """
    for batch in batches:
        file_metadata = batch.drop_columns(["source", "error"])
        buffered_blocks = []
        buffered_bytes = 0
        for row_index, (source, error) in enumerate(
            iter_payloads(batch, "source", "error")
        ):
            for block in _iter_archive_blocks(source, error, block_bytes, check_first):
                buffered_blocks.append((row_index, block))
                buffered_bytes += len(block.text)
                if buffered_bytes >= min(block_bytes, CHUNK_BYTES):
                    yield _build_block_batch(file_metadata, buffered_blocks)
                    buffered_blocks, buffered_bytes = [], 0
        if buffered_blocks:
            yield _build_block_batch(file_metadata, buffered_blocks)


def _parse_block_vectorized(block: bytes) -> pa.ListArray | None:
    """Parse a block without creating per-record Python objects. Return None if it has stray or unclosed quotes."""
    data = np.frombuffer(b"\n" + block.decode("latin-1").encode() + b"\n", np.uint8)
    quote_offsets = _find_paired_quotes(data)
    if quote_offsets is None or len(quote_offsets) % 2:
        return None
    is_quote = data == ord('"')
    is_delimiter = (
        (data == ord(";")) | (data == ord("\n"))
    ) & ~np.logical_xor.accumulate(is_quote)
    field_ends = np.flatnonzero(is_delimiter)
    line_offsets = np.flatnonzero(data[field_ends] == ord("\n"))
    line_feeds = field_ends[line_offsets]
    # The final line feed was appended above, so a carriage return before it is field content.
    is_crlf = data[line_feeds - 1] == ord("\r")
    is_crlf[-1] = False

    is_content = ~(is_quote | is_delimiter)
    is_content[line_feeds[is_crlf] - 1] = False
    is_content[quote_offsets[::2][is_quote[quote_offsets[::2] - 1]]] = True
    field_offsets = np.cumsum(is_content, dtype=np.int32)[field_ends]
    fields = pa.StringArray.from_buffers(
        len(field_ends) - 1, pa.py_buffer(field_offsets), pa.py_buffer(data[is_content])
    )
    lines = pa.ListArray.from_arrays(line_offsets.astype(np.int32), fields)
    return lines.filter(np.diff(line_feeds) - is_crlf[1:] > 1)


def _parse_block_by_record(block: bytes) -> pa.ListArray:
    """Parse a block with the csv module, which also handles stray or unclosed quotes."""
    csv.field_size_limit(2 * MAX_RECORD_BYTES)
    text, bare_cr_count = _BARE_CR_PATTERN.subn(
        _CR_PLACEHOLDER, block.decode("latin-1")
    )
    records = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    fields = pa.array(list(records), pa.list_(pa.string()))
    if bare_cr_count:
        fields = pa.ListArray.from_arrays(
            fields.offsets, pc.replace_substring(fields.values, _CR_PLACEHOLDER, "\r")
        )
    return fields


def _parse_block(block: bytes) -> pa.ListArray:
    records = _parse_block_vectorized(block)
    return _parse_block_by_record(block) if records is None else records


def _is_safe_to_concatenate(block: bytes) -> bool:
    """Return whether the block can be joined to other safe blocks with a line feed without changing any records."""
    quote_offsets = _find_paired_quotes(np.frombuffer(b"\n" + block, np.uint8))
    return (
        quote_offsets is not None
        and len(quote_offsets) % 2 == 0
        and not block.endswith(b"\r")
    )


def _parse_all_blocks(blocks: list[bytes]) -> tuple[pa.ListArray, np.ndarray]:
    """Return all records in order and the record count per block. Most blocks are concatenated and parsed together."""
    can_concat = np.array(
        [
            len(block) < CHUNK_BYTES and _is_safe_to_concatenate(block)
            for block in blocks
        ]
    )
    concat_indices = np.flatnonzero(can_concat)
    separate_indices = np.flatnonzero(~can_concat)
    text = b"".join(blocks[i] + b"\n" for i in concat_indices)
    record_ends = _find_record_ends(text)
    block_ends = np.cumsum([len(blocks[i]) + 1 for i in concat_indices])
    counts = np.diff(
        np.searchsorted(
            record_ends[_non_empty_line_mask(text, record_ends)], block_ends, "right"
        ),
        prepend=0,
    )
    separate_records = [_parse_block(blocks[i]) for i in separate_indices]
    counts = np.array([*counts, *map(len, separate_records)], np.int64)
    records = pa.concat_arrays([_parse_block(text), *separate_records])
    order = np.concatenate([concat_indices, separate_indices])
    if len(concat_indices) and len(separate_indices):
        records = records.take(np.argsort(np.repeat(order, counts), kind="stable"))
    return records, counts[np.argsort(order)]


def _rebatch_by_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``CHUNK_BYTES`` of text, excluding its last block."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def parse_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode blocks into records, then emit one summary row per file with this task's totals and null ``fields``."""
    summaries, metadata_batches = {}, []
    for batch in _rebatch_by_size(batches):
        start_time = time.monotonic()
        file_metadata = batch.drop_columns(["first_record", "text", "seconds", "error"])
        records, counts = _parse_all_blocks(batch["text"].to_pylist())
        seconds_per_record = (time.monotonic() - start_time) / max(len(records), 1)
        metadata_rows = file_metadata.to_pylist()
        seconds = batch["seconds"].to_pylist()
        errors = batch["error"].to_pylist()
        new_file_indices = []
        for row_index, count in enumerate(counts.tolist()):
            if (key := repr(metadata_rows[row_index])) not in summaries:
                summaries[key] = {"tally": 0, "seconds": 0.0, "error": None}
                new_file_indices.append(row_index)
            summary = summaries[key]
            summary["tally"] += count
            summary["seconds"] += seconds[row_index] + count * seconds_per_record
            summary["error"] = summary["error"] or errors[row_index]
        metadata_batches.append(
            file_metadata.take(np.array(new_file_indices, np.int64))
        )

        number_offsets = batch["first_record"].to_numpy() - (np.cumsum(counts) - counts)
        record_numbers = pa.array(
            np.arange(len(records)) + np.repeat(number_offsets, counts)
        )
        null_summary_columns = {
            key: pa.nulls(len(records), dtype) for key, dtype in _SUMMARY_FIELDS.items()
        }
        record_metadata = file_metadata.take(np.repeat(np.arange(len(counts)), counts))
        yield append_columns(
            record_metadata,
            record_number=record_numbers,
            fields=records,
            **null_summary_columns,
        )
    if summaries:
        file_metadata = pa.Table.from_batches(metadata_batches).combine_chunks()
        for key, dtype in {
            "record_number": pa.int64(),
            "fields": pa.list_(pa.string()),
            **_SUMMARY_FIELDS,
        }.items():
            file_metadata = file_metadata.append_column(
                key,
                pa.array([summary.get(key) for summary in summaries.values()], dtype),
            )
        yield from file_metadata.to_batches()


def read_archives(
    batches: Batches, block_bytes: int, check_first: bool = True
) -> Iterator[pa.RecordBatch]:
    """Run ``cut_blocks`` and ``parse_blocks`` in a single task."""
    return parse_blocks(
        batch.drop_columns("block")
        for batch in cut_blocks(batches, block_bytes, check_first)
    )


def _get_uncompressed_size(source: str | None) -> int | None:
    if source is None:
        return None
    # Failing to open the file is a storage error rather than a corrupt archive, so it fails the task.
    with _open(source) as file:
        try:
            with zipfile.ZipFile(file) as archive:
                return _get_verified_size(archive)
        except _CORRUPT_ARCHIVE_ERRORS:
            return None


def text_sizes(sources: pa.Array) -> pa.Array:
    """Return the uncompressed size in bytes of each ZIP file's first member, or null if it is unreadable."""
    return pa.array(
        [_get_uncompressed_size(source) for source in sources.to_pylist()], pa.int64()
    )


def _iter_numbered_blocks(
    source: str, size: int, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield exactly ``size // block_bytes + 1`` pairs of first record number and block. Trailing blocks may be empty."""
    with _open_first_member(source, check_first=False) as member:
        blocks, first_record, remaining_bytes = (
            _iter_record_blocks(member, block_bytes),
            1,
            size,
        )
        for remaining_blocks in reversed(range(size // block_bytes + 1)):
            block, record_count = next(blocks, (b"", 0))
            remaining_bytes -= len(block)
            if not remaining_blocks and (remaining_bytes or next(blocks, None)):
                raise OSError(f"{source} changed while it was read")
            yield first_record, block
            first_record += record_count


def blocks_at(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the archive block identified by each struct of ``source``, ``size``, ``block_bytes`` and ``block``.

    Blocks can be requested in any order, but sequential access decompresses the archive only once.
    """
    blocks = next_position = None
    for batch in places:
        for block_ref in batch.to_pylist():
            archive = (block_ref["source"], block_ref["size"], block_ref["block_bytes"])
            block_index = block_ref["block"]
            if (archive, block_index) != next_position:
                blocks = islice(_iter_numbered_blocks(*archive), block_index, None)
            next_position = archive, block_index + 1
            yield pa.array([next(blocks)], _BLOCK_TYPE)


def block_records(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse each text block into an array of records, keeping only one block's records in memory at a time."""
    for batch in blocks:
        for block in batch:
            records = _parse_block(block.as_py())
            yield pa.ListArray.from_arrays([0, len(records)], records)


def _read_lines_in_range(file: BinaryIO, start: int, stop: int) -> tuple[int, bytes]:
    """Read the complete lines that begin in the byte range ``[start, stop)`` and return ``(offset, lines)``."""
    lookbehind_bytes = min(start, 1)
    file.seek(start - lookbehind_bytes)
    lines = file.read(stop - start + lookbehind_bytes)
    skipped_bytes = (lines.find(b"\n") + 1 or len(lines)) if start else 0
    lines = lines[skipped_bytes:]
    if lines and not lines.endswith(b"\n"):
        remainder = file.readline(MAX_RECORD_BYTES + 1)
        if len(remainder) > MAX_RECORD_BYTES:
            raise OverlongRecord(f"no line ends within {MAX_RECORD_BYTES} bytes")
        lines += remainder
    return start - lookbehind_bytes + skipped_bytes, lines


def _scan_both_quote_states(offset: int, lines: bytes) -> tuple[dict, dict]:
    """Return two parse states for ``lines``: one starting outside a quoted field and one starting inside."""
    record_ends = _find_record_ends(lines)
    outside_state = {
        "start": offset if lines else None,
        "records": _count_records(lines, record_ends),
    }
    outside_state["open"] = record_ends.max(initial=0) < len(lines)
    first_end = len(_RECORD_PATTERN.match(b'"' + lines)[1] or b'"') - 1
    if not first_end:
        return outside_state, {"start": None, "records": 0, "open": True}
    # Both scans almost always find the same record boundaries after the first record.
    remainder = lines[first_end:]
    record_ends = (
        record_ends[record_ends > first_end] - first_end
        if first_end in record_ends
        else _find_record_ends(remainder)
    )
    inside_state = {
        "start": offset + first_end,
        "records": 1 + _count_records(remainder, record_ends),
    }
    return outside_state, inside_state | {
        "open": record_ends.max(initial=0) < len(remainder)
    }


def probe_splits(batches: Batches, split_bytes: int) -> Iterator[pa.RecordBatch]:
    """Add ``outside`` and ``inside`` parse states for each ``split`` of an uncompressed ``source``.

    Each state covers the lines that begin in the split. It holds the offset where the first new record
    can ``start``, the number of ``records`` that end in those lines, and whether the last is still ``open``.
    """
    for (row,) in iter_rows(batches):
        source = row["source"][0].as_py()
        start = row["split"][0].as_py() * split_bytes
        with io.BufferedReader(_open(source)) as file:
            outside_state, inside_state = _scan_both_quote_states(
                *_read_lines_in_range(file, start, start + split_bytes)
            )
        yield extend(
            row,
            outside=pa.array([outside_state], _PARSE_STATE_TYPE),
            inside=pa.array([inside_state], _PARSE_STATE_TYPE),
        )


def read_ranges(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Explode each byte range ``[start, stop)`` of an uncompressed ``source`` into records."""
    for row, source, start, stop, first_record in iter_rows(
        batches, "source", "start", "stop", "first_record"
    ):
        with _open(source) as file:
            for block, _ in _iter_record_blocks(
                file.get_stream(start, stop - start), block_bytes
            ):
                records = _parse_block(block)
                yield extend(
                    row,
                    record_number=pa.array(np.arange(len(records)) + first_record),
                    fields=records,
                )
                first_record += len(records)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
