"""Detect changes in polled status documents and publish one message per station change."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from flowlake.lake import catalog
from flowlake.lake.scratch import ScratchDir
from flowlake.lake.table import Watermark, Table
from flowlake.lake.warehouse import Warehouse
from flowlake.operators.change_filter import (
    filter_changed_entries,
    choose_slice_seconds,
    compute_state_updates,
)
from flowlake.operators.joins import null_safe_join, union_by_name
from flowlake.session import run_concurrently
from flowlake.sources.feeds import explode_reports, parse_status_reports
from flowlake.streaming.runner import run_stream

log = logging.getLogger(__name__)


def publish_changes(warehouse: Warehouse, polls: DataFrame) -> None:
    """Publish the changed entries of a stream of polls to the warehouse's status topic.

    Micro-batches only parse their polls into `pending_polls`. All polls of a run are then filtered
    together in fetch order, so the result is independent of batch boundaries and file order.

    `status_seen` stores each station's last report time and is updated only after the messages are
    published, so an interruption can't lose a change. Unusable polls go to `unusable_polls`.
    """
    warehouse.create(catalog.STATUS_SEEN, catalog.UNUSABLE_POLLS)
    pending_table = warehouse.table(catalog.PENDING_POLLS)
    # Complete any run that was interrupted after publishing before appending new polls.
    if warehouse.status_changes().has(_get_run_mark(pending_table).position):
        _publish_pending(warehouse)

    def parse_batch(batch: DataFrame, watermark: Watermark, _: ScratchDir) -> None:
        pending_table.append(parse_status_reports(batch, with_payload=True), watermark)

    run_stream(warehouse, "publish", polls, parse_batch)
    if pending_table.has_files():
        _publish_pending(warehouse)


def _get_run_mark(pending_table: Table) -> Watermark:
    """Return the watermark of the topic batch that the pending polls are published as."""
    return Watermark("published", (pending_table.position("published") or 0) + 1)


def _publish_pending(warehouse: Warehouse) -> None:
    pending_table = warehouse.table(catalog.PENDING_POLLS)
    state_table = warehouse.table(catalog.STATUS_SEEN)
    watermark = _get_run_mark(pending_table)
    version = pending_table.snapshot().version
    polls = pending_table.read(version=version)
    n_polls, n_unusable = polls.selectExpr(
        "count(*)", "count_if(reports IS NULL)"
    ).first()
    messages = _detect_changes(
        explode_reports(polls.drop("system_id")), state_table, n_polls
    ).selectExpr(
        "*", "xxhash64(poll_id, entry_index) AS message_id", "fetched_at AS received_at"
    )
    published = warehouse.status_changes().publish(messages, watermark.position)

    def compute_latest_state(stored: DataFrame) -> DataFrame:
        # Stored state has no poll ID, so a message with the same fetch time takes precedence.
        previous_state = stored.withColumnRenamed("seen_at", "received_at")
        return compute_state_updates(
            union_by_name(published, previous_state), polled_at="received_at"
        )

    writes = [lambda: state_table.rewrite(compute_latest_state, mark=watermark)]
    if n_unusable:
        log.warning("%d of %d polls were unusable", n_unusable, n_polls)
        unusable_table = warehouse.table(catalog.UNUSABLE_POLLS)
        writes.append(
            lambda: unusable_table.append(polls.filter("reports IS NULL"), watermark)
        )
    run_concurrently(warehouse.spark, writes)
    pending_table.drop_rows_of(version, watermark)
    pending_table.vacuum(keep_versions=0)


def _detect_changes(entries: DataFrame, state_table: Table, n_polls: int) -> DataFrame:
    """Return the changed entries to publish.

    An entry fetched before its station's stored state is late and can't update that state. It is
    still published if its report time differs from the stored one, because it may be a new reading.
    """
    if not state_table.has_files():
        return filter_changed_entries(entries, None, choose_slice_seconds(n_polls))
    state = state_table.read()
    joined = null_safe_join(
        entries, state.withColumnRenamed("last_reported", "stored"), ["station_id"]
    )
    late = joined.filter("fetched_at < seen_at AND last_reported != stored").select(
        *entries.columns
    )
    on_time = joined.filter("(fetched_at < seen_at) IS NOT TRUE").select(
        *entries.columns
    )
    return filter_changed_entries(on_time, state, choose_slice_seconds(n_polls)).union(
        late
    )
