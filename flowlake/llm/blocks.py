"""Corpus-wide statistics of hashed keys, joined back to the documents that contain the keys.

The corpus is staged once, in blocks of a few megabytes of text. In an *exchange*, every block sends
one request per distinct key, Spark shards the keys by hash range, and the responses are returned in
request order. As a result, nothing is broadcast, a key costs one record per block regardless of its
frequency, and responses include neither keys nor positions. Keys from the same block and shard are
packed into one row; on a very large corpus this approaches an ordinary shuffle of one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlake.llm.arrays import (
    encode_binary_column,
    decode_binary_column,
    serialise_table,
    find_run_offsets,
    slice_by_weight,
    deserialise_table,
    encode_varint_column,
    decode_varint_column,
)
from flowlake.llm.frames import Workspace, text_bytes, limit_arrow_batch_size

# A task needs up to fifty times this much memory. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 3 * 1024**2

_REQUEST_SCHEMA = "block long, shard long, keys binary, sent binary"
_RESPONSE_SCHEMA = "block long, shard long, answers binary, figures array<long>"


@dataclass(frozen=True)
class ExchangeResult:
    """The staged responses of an exchange."""

    rows: DataFrame

    def totals(self, num_metrics: int) -> list[int]:
        """Sum the first `num_metrics` response metrics across all shards."""
        totals_df = self.rows.agg(
            *(F.sum(F.get("figures", index)) for index in range(num_metrics))
        )
        return [total or 0 for total in totals_df.first()]


class Corpus:
    """Documents staged with all their columns in blocks, each sorted by `doc_id`, nulls last."""

    def __init__(
        self, docs_df: DataFrame, workspace: Workspace, block_bytes: int = BLOCK_BYTES
    ) -> None:
        def serialise_blocks(batches):
            for block in _split_into_blocks(batches, block_bytes):
                yield pa.record_batch(
                    {"rows": [serialise_table(block.sort_by("doc_id"))]}
                )

        limit_arrow_batch_size(docs_df.sparkSession)
        blocks_df = docs_df.mapInArrow(serialise_blocks, "rows binary")
        blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
        self._blocks, self._count = workspace.stage_counting(blocks_df)
        self._space = workspace

    def map(
        self,
        map_fn: Callable,
        schema: str | StructType,
        given: Sequence[ExchangeResult],
    ) -> DataFrame:
        """Apply `map_fn(block, *responses)` to each block and union the resulting Arrow tables."""
        return self._map_numbered(lambda _, *inputs: map_fn(*inputs), schema, given)

    def exchange(
        self,
        request_fn: Callable,
        response_fn: Callable,
        given: Sequence[ExchangeResult] = (),
    ) -> ExchangeResult:
        """Shuffle equal keys from all blocks to the same shard and stage a response for each.

        `request_fn(block, *responses)` returns a block's hashes in ascending order, with an integer
        or a row of integers per hash. `response_fn(keys, *value_columns)` receives one shard's
        requests, ordered by block. It returns an integer or a row per request, and a list of
        metrics for `ExchangeResult.totals`. A block later receives its responses as one flat array.
        """
        num_shards = self._count

        def build_requests(block_id, *inputs):
            keys, values = request_fn(*inputs)
            shard_ids = ((keys >> 32) * num_shards >> 32).view(np.int64)
            offsets = find_run_offsets(shard_ids)
            return pa.table(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "shard": shard_ids[offsets[:-1]],
                    "keys": encode_binary_column(keys, offsets),
                    "sent": encode_varint_column(values, offsets),
                }
            )

        def build_responses(requests):
            requests = requests.sort_by("block")
            keys, offsets = decode_binary_column(requests["keys"], np.uint64)
            values, metrics = response_fn(
                keys, *decode_varint_column(requests["sent"]).reshape(len(keys), -1).T
            )
            metrics_column = [[int(metric) for metric in metrics]] + [None] * (
                len(requests) - 1
            )
            return pa.table(
                {
                    "block": requests["block"],
                    "shard": requests["shard"],
                    "answers": encode_varint_column(values, offsets),
                    "figures": pa.array(metrics_column, pa.list_(pa.int64())),
                }
            )

        requests_by_shard = self._map_numbered(
            build_requests, _REQUEST_SCHEMA, given
        ).groupBy("shard")
        return ExchangeResult(
            self._space.stage(
                requests_by_shard.applyInArrow(build_responses, _RESPONSE_SCHEMA)
            )
        )

    def _map_numbered(
        self, map_fn: Callable, schema, given: Sequence[ExchangeResult]
    ) -> DataFrame:
        num_steps = len(given)

        def map_blocks(batches):
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["rows"], strict=True
                ):
                    yield from map_fn(block_id, deserialise_table(payload)).to_batches()

        def map_block_with_responses(block, shard_responses):
            shard_responses = shard_responses.sort_by("shard")
            responses = [
                decode_varint_column(
                    shard_responses["answers"].filter(
                        pc.equal(shard_responses["step"], step)
                    )
                )
                for step in range(num_steps)
            ]
            return map_fn(
                block["block"][0].as_py(),
                deserialise_table(block["rows"][0]),
                *responses,
            )

        if not given:
            return self._blocks.mapInArrow(map_blocks, schema)
        response_dfs = [
            result.rows.select("block", "shard", "answers", F.lit(step).alias("step"))
            for step, result in enumerate(given)
        ]
        responses_by_block = reduce(DataFrame.unionByName, response_dfs).groupBy(
            "block"
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(map_block_with_responses, schema)
        )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        table = pa.concat_tables([*remainder, pa.table(batch)])
        blocks = [
            table[span]
            for span in slice_by_weight(text_bytes(table["text"]), block_bytes)
        ]
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder
