"""Change data capture for a polled feed: find entries that differ from their station's state.

An entry is a change if its `last_reported` differs from the station's state before the poll. The
last changed entry becomes the new state. Each poll is therefore a state transition: if the state
equals the poll's last value (its `trigger`), the new state is the last value that differs from the
trigger; otherwise it is the trigger itself. Transitions can be composed with window functions into
a transition of the same form, so a long history can be processed in independent time slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.frames import cumulative_frame
from flowlake.functions.temporal import HOUR, period_start
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.joins import null_safe_join

POLL_ORDER = ("fetched_at", "poll_id")

# Maximum polls in a station's window partition; longer histories are sliced by hour.
POLLS_PER_WINDOW = 100_000


def choose_slice_seconds(poll_count: int) -> int | None:
    """Return the `slice_seconds` value that bounds window partitions for this poll count."""
    return HOUR if poll_count > POLLS_PER_WINDOW else None


def filter_changed_entries(
    entries: DataFrame, state: DataFrame | None = None, slice_seconds: int | None = None
) -> DataFrame:
    """Return the changed entries, given each station's initial `last_reported` in `state`.

    `entries` must have `station_id`, `fetched_at`, `poll_id`, `entry_index` and `last_reported`;
    any other columns are passed through.
    """
    columns = entries.columns
    partition_cols = ["station_id"]
    if slice_seconds:
        entries = entries.withColumn(
            "_slice", period_start("fetched_at", slice_seconds)
        )
        partition_cols.append("_slice")
    payload_cols = [
        name
        for name in columns
        if name not in ("station_id", *POLL_ORDER, "entry_index")
    ]
    non_trigger_values = "array_remove(_entries.last_reported, trigger)"
    polls = (
        entries.repartition(*partition_cols)
        .groupBy(*partition_cols, *POLL_ORDER)
        .agg(
            F.sort_array(F.collect_list(F.struct("entry_index", *payload_cols))).alias(
                "_entries"
            )
        )
        .selectExpr("*", "element_at(_entries, -1).last_reported AS trigger")
        .selectExpr(
            "*",
            f"coalesce(try_element_at({non_trigger_values}, -1), trigger) AS if_equal",
            "trigger AS if_different",
        )
    )
    if slice_seconds:
        slices = _with_initial_state(
            _compose_transitions(polls.drop("_entries"), partition_cols), state
        )
        initial_states = _propagate_state(
            slices, ["station_id"], ["_slice"]
        ).selectExpr(*partition_cols, "before AS start")
        polls = polls.join(initial_states, partition_cols)
    else:
        polls = _with_initial_state(polls, state)
    return (
        _propagate_state(polls, partition_cols, POLL_ORDER)
        .select("station_id", *POLL_ORDER, "before", F.inline("_entries"))
        .filter("NOT last_reported <=> before")
        .select(*columns)
    )


def compute_state_updates(
    changes: DataFrame, polled_at: str = "fetched_at"
) -> DataFrame:
    """Return the new state of each changed station: its latest change and when it was seen."""
    latest_changes = deduplicate_by_key(
        changes, ["station_id"], [polled_at, "poll_id", "entry_index"]
    )
    return latest_changes.selectExpr(
        "station_id", "last_reported", f"{polled_at} AS seen_at"
    )


def _with_initial_state(transitions: DataFrame, state: DataFrame | None) -> DataFrame:
    if state is None:
        return transitions.withColumn("start", F.expr("bigint(NULL)"))
    initial_states = state.selectExpr("station_id", "last_reported AS start")
    return null_safe_join(transitions, initial_states, ["station_id"])


def _propagate_state(
    transitions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the state `before` and `after` each transition, beginning with the first row's `start`.

    Whether the state matches a transition's trigger depends only on whether it matched the previous
    trigger: the result is either constant, unchanged or inverted. It can therefore be derived from
    the last constant result and the parity of the inversions since then.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)

    def matches_trigger(outcome_col: str) -> Column:
        return F.coalesce(F.lag(outcome_col).over(window), "start").eqNullSafe(
            F.col("trigger")
        )

    is_inversion = F.expr("_via_different AND NOT _via_equal")
    parity_anchor = F.expr(
        "IF(_via_equal = _via_different, int(_via_equal) + _reversals, NULL)"
    )
    return (
        transitions.withColumns(
            {
                "_via_equal": matches_trigger("if_equal"),
                "_via_different": matches_trigger("if_different"),
            }
        )
        .withColumn(
            "_reversals", F.count_if(is_inversion).over(cumulative_frame(window))
        )
        .withColumn(
            "_certain",
            F.last(parity_anchor, ignorenulls=True).over(cumulative_frame(window)),
        )
        .withColumn(
            "after",
            F.expr("IF((_certain + _reversals) % 2 = 1, if_equal, if_different)"),
        )
        .withColumn("before", F.coalesce(F.lag("after").over(window), "start"))
    )


def _compose_transitions(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compose a slice's polls into one transition by evaluating both possible initial states."""
    scenarios = polls.selectExpr(
        "*", "explode(array(true, false)) AS _equal_at_start"
    ).withColumn("start", F.expr("IF(_equal_at_start, trigger, NULL)"))
    sort_key = f"struct({', '.join(POLL_ORDER)})"
    return (
        _propagate_state(scenarios, [*keys, "_equal_at_start"], POLL_ORDER)
        .groupBy(*keys)
        .agg(
            F.expr(f"min_by(trigger, {sort_key}) AS trigger"),
            F.expr(
                f"max_by(after, {sort_key}) FILTER (WHERE _equal_at_start) AS if_equal"
            ),
            F.expr(
                f"max_by(after, {sort_key}) FILTER (WHERE NOT _equal_at_start) AS if_different"
            ),
        )
    )
