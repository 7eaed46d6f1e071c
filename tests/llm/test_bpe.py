"""Tests that the BPE transducer's token IDs match tiktoken and decode back to the input text."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlake.llm.bpe import (
    SPLIT_PATTERN,
    StreamDecoder,
    Tokenizer,
    Transducer,
    read_ranks,
    build_vocabulary,
)
from flowlake.llm.queries import RANKS_FILE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    deterministic_settings,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@deterministic_settings
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=8),
    st.sampled_from([5, 10_000]),
)
def test_transducer_matches_tiktoken_for_any_ranks_and_cache_size(
    tokens, pieces, max_arcs
):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    transducer = Transducer(ranks, max_arcs)
    reference = make_tiktoken_encoding(ranks)
    for piece in pieces:
        ids = np.frombuffer(transducer.encode(piece.encode()), "<u4")
        assert ids.tolist() == reference.encode_ordinary(piece)


def test_state_count_is_bounded_for_long_input():
    transducer = Transducer(read_ranks(RANKS_FILE))
    transducer.encode(b"the" * 50_000)
    assert len(transducer._states) < 50


def test_tokenizer_matches_tiktoken_and_round_trips(spark):
    rng = random.Random(1)
    ranks = read_ranks(RANKS_FILE)
    alphabet = [
        *map(chr, [*range(0x530), *range(0x2000, 0x2070), *range(0x3000, 0x3090)]),
        "😀",
    ]
    texts = ["".join(rng.choices(alphabet + [" "] * 300, k=200)) for _ in range(60)]
    texts += [
        " ".join(generate_words(rng, 300)),
        "it's  we'LL 12345\n\n <|endoftext|>  ",
        "漢字" * 20_000,
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    tokenizer = Tokenizer(spark, ranks)
    reference = make_tiktoken_encoding(ranks)
    encoded = tokenizer.encode(make_documents_df(spark, rows, "ids", "a.b"))
    result = encoded.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_tokenizer_handles_invalid_ids_invalid_utf8_and_empty_table(spark):
    tokenizer = Tokenizer(spark, BYTE_RANKS)
    ids = spark.createDataFrame(
        [([97, 999, -1, None, 0xC3],), (None,), ([],)], "ids array<int>"
    )
    decoded = [row[0] for row in ids.select(tokenizer.decode("ids")).collect()]
    assert decoded == ["a" + "\ufffd" * 4, None, ""]
    # Synthetic input that is not valid UTF-8.
    invalid_utf8 = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert (
        bytes(tokenizer.encode(invalid_utf8).select("ids").first().ids).decode()
        == "a\ufffd"
    )
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []


@deterministic_settings
@given(st.text())
def test_stream_decoder_emits_each_character_on_its_last_byte(text):
    decoder = StreamDecoder(build_vocabulary(BYTE_RANKS))
    for char in text:
        *partial_outputs, last_output = [decoder.feed([byte]) for byte in char.encode()]
        assert (last_output, any(partial_outputs)) == (char, False)


@deterministic_settings
@given(st.lists(st.binary(max_size=5)))
def test_stream_decoder_output_is_independent_of_chunk_boundaries(chunks):
    decoder = StreamDecoder(build_vocabulary(BYTE_RANKS))
    text = "".join(decoder.feed(list(chunk)) for chunk in chunks) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")
