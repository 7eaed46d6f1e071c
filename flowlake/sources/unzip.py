"""Extract zip archives inside Spark tasks, since Spark has no native zip support."""

from __future__ import annotations

import codecs
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "source_key string, block int, csv_members int, header binary, records array<binary>"
BLOCK_RECORDS = 4_096

_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        "source_key": pa.string(),
        "block": pa.int32(),
        "csv_members": pa.int32(),
        "header": pa.binary(),
        "records": pa.list_(pa.binary()),
    }
)
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Matches one quoted or unquoted CSV field. The regex behaves the same in Python and Java.
FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,]*+'
_ALL_QUOTES_CLOSED = re.compile(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+".encode())


def inflate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress archives (`source_key`, `content`) into blocks of undecoded CSV records.

    Every archive yields at least one block. A block with null `csv_members` marks the archive as
    unreadable, even if some of its records were already emitted.
    """
    buffer, buffer_size = [], 0
    for batch in batches:
        for key, content in zip(
            batch["source_key"].to_pylist(), batch["content"], strict=True
        ):
            for block_index, block in enumerate(_blocks(content.as_py())):
                buffer.append({"source_key": key, "block": block_index} | block)
                buffer_size += 1 + len(block.get("records", ()))
                if buffer_size >= BLOCK_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)
                    buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)


def _blocks(content: bytes) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            csv_members = [
                member for member in archive.infolist() if _is_csv(member.filename)
            ]
            for member in archive.infolist():
                with io.BufferedReader(archive.open(member), 1 << 16) as stream:
                    if csv_members == [member]:
                        yield from _iter_csv_blocks(stream)
                    # Reading a member to its end verifies its checksum.
                    while stream.read(1 << 16):
                        pass
            if len(csv_members) != 1:
                yield {"csv_members": len(csv_members)}
    except _ARCHIVE_READ_ERRORS:
        yield {"csv_members": None}


def _is_csv(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith("__MACOSX/")


def _iter_csv_blocks(stream: io.BufferedReader) -> Iterator[dict]:
    if stream.peek(3).startswith(codecs.BOM_UTF8):
        stream.read(3)
    records = _iter_records(stream)
    header = next(records, None)
    while True:
        block = list(islice(records, BLOCK_RECORDS))
        yield {"csv_members": 1, "header": header, "records": block}
        if len(block) < BLOCK_RECORDS:
            return


def _iter_records(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Yield non-blank CSV records without line endings. Quoted fields may span multiple lines."""
    for record in lines:
        if record.count(b'"') % 2 and not _ALL_QUOTES_CLOSED.fullmatch(record):
            parts = [record]
            for line in lines:
                parts.append(line)
                if _ALL_QUOTES_CLOSED.fullmatch(b'"' + line):
                    break
            record = b"".join(parts)
        if record := record.rstrip(b"\r\n"):
            yield record
