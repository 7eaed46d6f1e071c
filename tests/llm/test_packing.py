"""Test that packing preserves all words, respects bin capacity and avoids source or duplicate conflicts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlake.llm.packing import pack_best_fit, pack_documents
from flowlake.llm.queries import packed_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    all_links,
    make_documents_df,
    apply_random_edits,
    generate_words,
    deterministic_settings,
    smallest_reached,
    split_words,
)

BITS = st.sampled_from([0, 1, 2, 4, 1 << 70])


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 10), BITS, BITS), min_size=1))
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = defaultdict(list)
    for item, (assigned_bin, offset) in zip(
        items, pack_best_fit(*zip(*items), 10), strict=True
    ):
        bin_loads = {
            bin_id: sum(size for size, _, _ in bin_items)
            for bin_id, bin_items in bins.items()
        }
        compatible_bins = [
            bin_id
            for bin_id, bin_items in bins.items()
            if bin_loads[bin_id] + item[0] <= 10
            and not any(
                source & item[1] or cluster & item[2]
                for _, source, cluster in bin_items
            )
        ]
        assert assigned_bin == max(
            compatible_bins, key=bin_loads.get, default=len(bins)
        )
        assert offset == bin_loads.get(assigned_bin, 0)
        bins[assigned_bin].append(item)


def test_packing_is_dense_and_conflict_free_with_skewed_sources(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, int(rng.lognormvariate(3.4, 0.9)))) + "\n"
        for _ in range(900)
    ]
    rows = list(enumerate(texts + ["one copy among many"] * 60 + EDGE_CASE_TEXTS))
    source = F.expr("IF(doc_id % 3 = 0, 'large', string(doc_id % 19))")
    docs = make_documents_df(spark, rows, "group", "piece", "cluster").withColumn(
        "source", source
    )
    chunks = pack_documents(docs, capacity=100, group_pieces=400).collect()

    texts_by_doc = defaultdict(list)
    chunks_by_bin = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        assert chunk.n_tokens == len(split_words(chunk.text))
        texts_by_doc[chunk.doc_id].append(chunk.text or "")
    assert {id_: "".join(chunk_texts) for id_, chunk_texts in texts_by_doc.items()} == {
        id_: text or "" for id_, text in rows
    }
    for chunk in sorted(chunks, key=lambda chunk: (chunk.bin_offset, chunk.n_tokens)):
        bin_chunks = chunks_by_bin[chunk.bin_id]
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bin_chunks)
            <= 100 - chunk.n_tokens
        )
        assert chunk.source not in [other.source for other in bin_chunks]
        assert not chunk.n_tokens or chunk.text not in [
            other.text for other in bin_chunks
        ]
        bin_chunks.append(chunk)
    # No two chunks that are full-size or from the large source can share a bin.
    assert len(chunks_by_bin) < 1.03 * sum(
        chunk.n_tokens == 100 or chunk.source == "large" for chunk in chunks
    )
    repartitioned_chunks = pack_documents(
        docs.repartition(7), capacity=100, group_pieces=400
    ).collect()
    assert Counter(repartitioned_chunks) == Counter(chunks)


def test_documents_in_same_component_never_share_a_bin(spark, tmp_path):
    # Synthetic chains of near-duplicates whose endpoints are only connected transitively.
    rng, texts = random.Random(2), []
    for _ in range(8):
        words = generate_words(rng, 50)
        texts += [
            " ".join(words := apply_random_edits(rng, words, 1)) for _ in range(6)
        ]
    component_ids = smallest_reached(all_links(enumerate(texts)))
    # Include null IDs and one duplicate row.
    rows = [(None if id_ % 6 == 3 else id_, text) for id_, text in enumerate(texts)]
    rows.append(rows[0])
    docs = make_documents_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = packed_sequences(spark, str(tmp_path)).collect()
    assert Counter((chunk.doc_id, chunk.text) for chunk in chunks) == Counter(rows)
    assignments = [
        (chunk.bin_id, component_ids[texts.index(chunk.text)]) for chunk in chunks
    ]
    assert len(set(assignments)) == len(rows)
    assert [(chunk.bin_id, chunk.cluster) for chunk in chunks] == assignments


def test_explicit_cluster_column_with_nulls_and_duplicate_rows(spark):
    rows = [(1, "a", 9), (1, "a", 9), (2, "b", 9), (None, "c", None), (None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    chunks = pack_documents(docs, source=None, cluster="component").collect()
    assert sorted(Counter(chunk.bin_id for chunk in chunks).values()) == [1, 1, 3]


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, [], "source")).collect() == []
