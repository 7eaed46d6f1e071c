"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair of tokens. This gives a nondeterministic transducer that proposes token boundaries and checks
each token against the previous one. It is determinised lazily: a state is the set of remaining
candidate tokenisations, and each arc is built on first use. A token is emitted as soon as all
candidates agree on it, so the lookahead is bounded by the vocabulary, not by the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.arrays import decode_binary_column, build_list_column
from flowlake.llm.frames import broadcast_model, with_computed_columns

# Matches contractions; runs of letters, digits or symbols (optional leading space); and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker caches are cleared at these sizes and rebuilt on demand.
MAX_ARCS = 400_000
MAX_CACHE_ENTRIES = 300_000

_MAX_CACHE_KEY_LENGTH = 64
_IDS_PER_CHUNK = 1 << 16


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file. `folder` defaults to $TOKENIZER_DIR."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """BPE tokenizer for Spark columns. `ranks` gives the token ids and must cover all 256 bytes."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._transducer = broadcast_model(spark, Transducer(ranks))
        self._vocabulary = broadcast_model(spark, build_vocabulary(ranks))
        self._pattern = regex.compile(pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's full `text` into an `ids` column, without special tokens.

        Null or empty text gives an empty array, and invalid UTF-8 is read as U+FFFD. Rows are
        encoded independently. An existing `ids` column is replaced; all others are preserved.
        """
        return with_computed_columns(
            docs, lambda texts: {"ids": self._encode(texts)}, "ids array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of ids, preserving nulls. Unknown ids and invalid UTF-8 become U+FFFD."""

        @F.arrow_udf("string")
        def decode_batch(rows: pa.Array) -> pa.Array:
            texts = [self._decode(row.values) if row.is_valid else None for row in rows]
            return pa.array(texts, pa.string())

        return decode_batch(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, keeping only the token count and checksums.

        Adds `n_tokens`, `ids_sha256` (of little-endian 32-bit integers) and `decoded_sha256`.
        """

        def compute_digests(texts):
            encoded = [row.values for row in self._encode(texts)]
            return {
                "n_tokens": [len(ids) for ids in encoded],
                "ids_sha256": [
                    sha256(ids.to_numpy().astype("<u4")).hexdigest() for ids in encoded
                ],
                "decoded_sha256": [
                    sha256(self._decode(ids).encode()).hexdigest() for ids in encoded
                ],
            }

        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
        return with_computed_columns(docs, compute_digests, schema)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        encode_piece = self._transducer.value.pieces.__getitem__
        packed_ids = []
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            pieces = self._pattern.findall(
                text.decode(errors="replace"), concurrent=False
            )
            packed_ids.append(b"".join(map(encode_piece, pieces)))
        return build_list_column(
            *decode_binary_column(pa.array(packed_ids, pa.large_binary()), "<i4")
        )

    def _decode(self, ids: pa.Array) -> str:
        decoder = StreamDecoder(self._vocabulary.value)
        values = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
        starts = range(0, len(values), _IDS_PER_CHUNK)
        chunks = [
            decoder.feed(values[start : start + _IDS_PER_CHUNK]) for start in starts
        ]
        return "".join(chunks) + decoder.finish()


class _BoundedCache(dict):
    """Memoisation cache that skips long keys and is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        result = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Transducer:
    """Encodes the bytes of a pre-tokenised piece as token ids (little-endian 32-bit integers).

    A candidate is a tuple of completed tokens that have not been emitted yet, followed by the
    prefix of the current token. State ids are multiples of 256, so `state + byte` uniquely
    identifies an arc.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = dict(ranks)
        self._max_arcs = max_arcs
        prefixes = (token[:end] for token in ranks for end in range(1, len(token) + 1))
        self._beginnings = {prefix: prefix for prefix in prefixes}
        self._stands = _BoundedCache(self._is_merge_result)
        self.pieces = _BoundedCache(lambda piece: self.encode(piece.encode()))
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        if piece in self._ranks:
            return self._ids([piece])
        state, emitted, arcs = 0, [], self._arcs
        for byte in piece:
            state, ids = arcs.get(state + byte) or self._build_arc(state, byte)
            emitted.append(ids)
        emitted.append(self._ids(self._states[state >> 8][1]))
        return b"".join(emitted)

    def _forget(self) -> None:
        self._arcs.clear()
        # Each state stores its candidates and the one that is valid if a token ends there.
        self._states, self._numbers = [((), ())], {}

    def _build_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        (candidates, completed), symbol = self._states[state >> 8], bytes([byte])
        extended = [
            (*tokens[:-1], prefix)
            for tokens in candidates
            if (prefix := self._beginnings.get(tokens[-1] + symbol))
        ]
        extended.append((*completed, symbol))
        n_common = 0
        while all(
            len(tokens) > n_common + 1 and tokens[n_common] == extended[0][n_common]
            for tokens in extended
        ):
            n_common += 1
        candidates = tuple(tokens[n_common:] for tokens in extended)

        is_full = len(self._arcs) >= self._max_arcs
        if is_full:
            self._forget()
        if candidates not in self._numbers:
            self._numbers[candidates] = len(self._states) << 8
            self._states.append((candidates, self._close(candidates)))
        arc = self._numbers[candidates], self._ids(completed[:n_common])
        if not is_full:
            self._arcs[state + byte] = arc
        return arc

    def _close(self, candidates: tuple) -> tuple[bytes, ...]:
        """Return the only candidate that is valid if a token ends at this position."""
        *others, last = (tokens for tokens in candidates if tokens[-1] in self._ranks)
        return next((tokens for tokens in others if self._stands[tokens[-2:]]), last)

    def _is_merge_result(self, tokens: tuple[bytes, ...]) -> bool:
        """Check if BPE merges, lowest rank first, rebuild one or two tokens from their bytes."""
        get_rank, no_merge = self._ranks.get, float("inf")
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while len(parts) > 1:
            pair_ranks = [
                get_rank(left + right, no_merge) for left, right in pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) == no_merge:
                break
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) == tokens

    def _ids(self, tokens) -> bytes:
        return b"".join([self._ranks[token].to_bytes(4, "little") for token in tokens])


def build_vocabulary(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array whose last entry is the replacement for unknown ids."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


class StreamDecoder:
    """Decodes token ids incrementally, handling tokens that end in the middle of a character.

    An incomplete trailing UTF-8 sequence is buffered until the next call.
    """

    def __init__(self, vocabulary: pa.Array) -> None:
        self._vocabulary = vocabulary
        self._unfinished = b""

    def feed(self, ids) -> str:
        clamped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._vocabulary) - 1
        )
        content, _ = decode_binary_column(self._vocabulary.take(clamped_ids), np.uint8)
        content = self._unfinished + content.tobytes()
        # UTF-8 is self-synchronising, so the last three bytes determine the decoder state.
        n_buffered = n_missing = 0
        for byte in content[-3:]:
            if byte >= 0xC0:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_missing > 1:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            else:
                n_buffered = n_missing = 0
        n_complete = len(content) - n_buffered
        self._unfinished = content[n_complete:]
        return content[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, decoding any truncated final character as U+FFFD."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
