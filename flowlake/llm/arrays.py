"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive segments of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def reduce_segments(
    values: np.ndarray, bounds: np.ndarray, combine=np.add
) -> np.ndarray:
    """Each segment's values combined; zero for an empty segment."""
    filled = bounds[1:] > bounds[:-1]
    found = combine.reduceat(values, bounds[:-1][filled])
    totals = np.zeros((len(filled), *found.shape[1:]), found.dtype)
    totals[filled] = found
    return totals


def build_span_mask(starts: np.ndarray, widths, size: int) -> np.ndarray:
    """Which of `size` positions lie in a span. No two spans may share a start or an end."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] += 1
    steps[starts + widths] -= 1
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most `limit`, or are a single row."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


class DistinctKeys(NamedTuple):
    keys: np.ndarray  # ascending
    first: np.ndarray  # where each key first occurs
    inverse: np.ndarray  # for each occurrence, the index of its key

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """For each key the sum of its occurrences' weights, or else their number."""
        return np.bincount(self.inverse, weights, len(self.keys)).astype(np.int64)


def distinct(keys: np.ndarray) -> DistinctKeys:
    """Like `np.unique`, without the stable sort that makes its first indices slow."""
    order = np.argsort(keys)
    ordered = keys[order]
    bounds = find_run_offsets(ordered)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return DistinctKeys(
        ordered[bounds[:-1]], np.minimum.reduceat(order, bounds[:-1]), inverse
    )


class KeyIndex:
    """Finds hashes among distinct ascending ones, in about two memory reads each."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        slots = np.bincount((keys >> self._shift).view(np.int64), minlength=1 << bits)
        self._slot_starts = lengths_to_offsets(slots).astype(np.int32)
        self._keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each hash, or -1."""
        at = self._slot_starts[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        found = self._keys[at]
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            at[behind] += 1
            found[behind] = ahead = self._keys[at[behind]]
            behind = behind[ahead < wanted[behind]]
        return np.where((found == wanted) & (at < len(self._keys) - 1), at, -1)


def encode_binary_column(values: np.ndarray, bounds: np.ndarray, kind=None) -> pa.Array:
    """One binary value for each segment, holding the bytes of its elements."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        kind or pa.binary(), len(bounds) - 1, [None, offsets, content]
    )


def decode_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The elements and bounds of a binary or string column: the reverse of `binary_column`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def encode_varint_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like `binary_column` for rows of integers, but seven bits to a byte: small ones take one."""
    rest = values.astype(np.uint64).ravel()
    lengths = np.ones(len(rest), np.int64)
    long = np.flatnonzero(rest > 127)
    lengths[long] = np.searchsorted(
        128 ** np.arange(10, dtype=np.uint64), rest[long], "right"
    )
    starts = lengths_to_offsets(lengths)
    content = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    while len(rest):
        goes_on = np.flatnonzero(rest > 127)
        content[at] = rest.astype(np.uint8)
        at, rest = at[goes_on] + 1, rest[goes_on] >> 7
        content[at - 1] |= 128
    return encode_binary_column(content, starts[bounds * math.prod(values.shape[1:])])


def decode_varint_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All integers of a `varint_column`, row after row."""
    content, _ = decode_binary_column(column, np.uint8)
    at = np.flatnonzero(content < 128)
    values = content[at].astype(np.int64)
    long = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    while len(long):
        at[long] -= 1
        values[long] = values[long] << 7 | content[at[long]] & 127
        long = long[content[at[long] - 1] > 127]
    return values


def build_list_column(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def serialise_table(rows: pa.Table) -> bytes:
    """Rows as one compressed value, so that they travel together."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialise_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
