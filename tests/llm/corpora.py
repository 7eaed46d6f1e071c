"""Synthetic test corpora and shared pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

deterministic_settings = settings(
    max_examples=200,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

SYLLABLES = "an ber ció dé el for gu hin is ka lo mü né or pa ri st th ul ve".split()
COMMON_WORDS = "the of and a to in is it".split()
# Made-up insults.
INSULTS = "grobnik snarfle wumpkin drizzlet".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "no\u00a0break\u2003or\x1fseparator \x00 \x00\x00 😀 É é",
    "x" * 70_000 + "a",
    "x" * 70_000 + "b",
    "again " * 3_000,
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 9 + ["."]
        )

    return [generate_word() for _ in range(count)]


def junk(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    return rng.choice(
        [
            " ".join(word + "###" for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:4] for _ in range(count // 4)),
        ]
    )


def insulting(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    for index in rng.sample(range(count), count // 25 + 1):
        words[index] = rng.choice([str.upper, str])(rng.choice(INSULTS)) + rng.choice(
            ["", "!"]
        )
    return " ".join(words)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def make_documents_df(
    spark: SparkSession, rows, *extra_columns: str, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding `extra_columns` with a constant value."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.withColumns({name: F.lit("other") for name in extra_columns})


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(
    rows, width: int = 5, min_jaccard_percent: int = 75
) -> dict[tuple[int, int], float]:
    doc_shingles = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= min_jaccard_percent * union_size
        ):
            similarities[min(left_id, right_id), max(left_id, right_id)] = (
                intersection_size / union_size
            )
    return similarities


def smallest_reached(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def remove_repeated_windows(
    rows, window: int = 20
) -> list[tuple[int | None, list[str]]]:
    """Return each document's words in ID order, dropping those in a previously seen window."""
    seen, deduplicated = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            (doc_id, [word for index, word in enumerate(words) if index not in removed])
        )
    return deduplicated
