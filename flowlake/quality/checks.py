"""Define and run data quality checks, and persist their results."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Literal

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.temporal import timestamp_ntz_lit, utc_now
from flowlake.lake.catalog import TEST_RESULTS
from flowlake.lake.warehouse import Warehouse
from flowlake.session import run_concurrently

log = logging.getLogger(__name__)

# Result messages are truncated to this many characters.
MESSAGE_LENGTH = 200

_RESULT_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("model", "check_name", "column_name", "rule", "status", "message")
    }
    | {"failures": pa.int64(), "execution_time": pa.float64()}
)

ModelReader = Callable[[str], DataFrame]


class ChecksFailed(RuntimeError):
    """Raised when a model's data quality checks fail or cannot run."""


@dataclass(frozen=True)
class Check:
    """A check that flags rows where the SQL predicate `offends` is true; null counts as passing.

    Each flagged row is one failure. If `min_repeats` is set, failures are instead the distinct
    values of `column` that occur in at least that many flagged rows.
    """

    name: str
    offends: str
    column: str | None = None
    rule: str = "expression"
    min_repeats: int | None = None
    severity: Literal["fail", "warn"] = "fail"

    def named(self, name: str) -> Check:
        return replace(self, name=name)

    def as_warning(self) -> Check:
        return replace(self, severity="warn")


def not_null(column: str) -> Check:
    return Check(f"{column}_not_null", f"{column} IS NULL", column, "not_null")


def unique(column: str, among: str = "true", rule: str = "unique") -> Check:
    return Check(
        f"{column}_{rule}", f"{column} IS NOT NULL AND {among}", column, rule, 2
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    values_sql = ", ".join(map(repr, values))
    return Check(
        f"{column}_accepted", f"{column} NOT IN ({values_sql})", column, "accepted", 1
    )


@dataclass(frozen=True)
class Suite:
    """The checks for one model. `prepare` enriches it with data from the models in `needs`.

    In a `row_wise` suite, each row passes or fails independently of the model's other rows.
    """

    model: str
    checks: Sequence[Check]
    prepare: Callable[[DataFrame, ModelReader], DataFrame] = lambda df, _: df
    needs: Sequence[str] = ()
    row_wise: bool = False

    def rows(self, read_model: ModelReader) -> DataFrame:
        return self.prepare(read_model(self.model), read_model)


FailureCounter = Callable[[Suite], list[int]]


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. `status` is 'pass', its severity, or 'error' if it couldn't run.

    A suite's checks share a single scan, so each reports that scan's `execution_time`.
    """

    model: str
    check_name: str
    column_name: str | None
    rule: str
    status: str
    failures: int
    message: str
    execution_time: float


def violations(df: DataFrame, check: Check) -> DataFrame:
    """Return a check's failing rows, or its failing values with their `count`, for debugging."""
    violations_df = df.filter(check.offends)
    if check.min_repeats is None:
        return violations_df
    return (
        violations_df.groupBy(check.column)
        .count()
        .filter(F.col("count") >= check.min_repeats)
    )


def count_failures(df: DataFrame, checks: Sequence[Check]) -> list[int]:
    """Return the failure count of each check, evaluating all checks in a single scan."""
    return count_failures_per_group(df, checks, "''").get("", [0] * len(checks))


def count_failures_per_group(
    df: DataFrame, checks: Sequence[Check], group_expr: str
) -> dict[str, list[int]]:
    """Count each check's failures, grouped by the low-cardinality SQL expression `group_expr`.

    Groups with no flagged rows are omitted. Uniqueness checks shuffle hashes first, and rerun on
    the actual values only if duplicate hashes are found.
    """
    hashed_indices = {
        index for index, check in enumerate(checks) if (check.min_repeats or 0) > 1
    }
    failures = _aggregate_failures(df, checks, group_expr, hashed_indices)
    if any(counts[index] for counts in failures.values() for index in hashed_indices):
        return _aggregate_failures(df, checks, group_expr, set())
    return failures


def _aggregate_failures(
    df: DataFrame, checks: Sequence[Check], group_expr: str, hashed_indices: set[int]
) -> dict[str, list[int]]:
    def build_stack_row(index: int, check: Check) -> str:
        value = f"string({check.column if check.min_repeats else 'NULL'})"
        key_sql = (
            f"string(NULL), xxhash64({value})"
            if index in hashed_indices
            else f"{value}, 0L"
        )
        return f"{index}, {check.offends}, {check.min_repeats or 0}, {key_sql}"

    stack_args = ", ".join(
        build_stack_row(*indexed_check) for indexed_check in enumerate(checks)
    )
    stack_expr = (
        f"stack({len(checks)}, {stack_args}) AS (number, offends, repeats, value, hash)"
    )
    counts_df = (
        df.selectExpr(f"{group_expr} AS part", stack_expr)
        .filter("offends")
        .groupBy("part", "number", "repeats", "value", "hash")
        .count()
        .groupBy("part", "number")
        .agg(F.expr("sum(IF(repeats = 0, count, bigint(count >= repeats)))"))
    )
    failures: dict[str, list[int]] = {}
    for group_key, index, count in counts_df.collect():
        failures.setdefault(group_key, [0] * len(checks))[index] = count
    return failures


def make_scan_counter(read_model: ModelReader) -> FailureCounter:
    """Return a failure counter that runs a full scan of the model loaded by `read_model`."""
    return lambda suite: count_failures(suite.rows(read_model), suite.checks)


def run_suites(
    spark: SparkSession, suites: Iterable[Suite], count: FailureCounter
) -> list[CheckResult]:
    """Run all suites concurrently, continuing past failures and errors; see `raise_on_errors`."""
    suite_results = run_concurrently(
        spark, [partial(_run_suite, suite, count) for suite in suites]
    )
    return [result for results in suite_results for result in results]


def raise_on_errors(results: Iterable[CheckResult]) -> None:
    """Raise `ChecksFailed` if a check couldn't run, so its 0 isn't mistaken for a real count."""
    for result in results:
        if result.status == "error":
            raise ChecksFailed(
                f"{result.model}.{result.check_name} didn't run: {result.message}"
            )


def all_checks_passed(results: Iterable[CheckResult]) -> bool:
    """Return whether the results allow building the next layer. Warnings are non-blocking."""
    return all(result.status in ("pass", "warn") for result in results)


def enforce_suite(suite: Suite, read_model: ModelReader) -> None:
    """Run a suite and raise `ChecksFailed` on any failure or error; otherwise log its warnings."""
    results = _run_suite(suite, make_scan_counter(read_model))
    messages = [
        f"{result.check_name}: {result.message}" for result in results if result.message
    ]
    if not all_checks_passed(results):
        raise ChecksFailed(f"{suite.model}: {'; '.join(messages)}")
    for warning in messages:
        log.warning("%s: %s", suite.model, warning)


def results_to_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    table = pa.Table.from_pylist([asdict(result) for result in results], _RESULT_SCHEMA)
    return spark.createDataFrame(table)


def record_results(
    warehouse: Warehouse,
    results: Iterable[CheckResult],
    invocation_id: str,
    recorded_at: datetime | None = None,
) -> None:
    """Append the results to the warehouse's test results table, creating it on first use."""
    audit_columns = {
        "invocation_id": F.lit(invocation_id),
        "test_name": F.concat_ws(".", "model", "check_name"),
        "recorded_at": timestamp_ntz_lit(recorded_at or utc_now()),
    }
    results_df = results_to_df(warehouse.spark, results).withColumns(audit_columns)
    warehouse.table(TEST_RESULTS).append(results_df.hint("rebalance"))


def _run_suite(suite: Suite, count: FailureCounter) -> list[CheckResult]:
    start_time = time.perf_counter()
    try:
        outcomes = [
            (
                (check.severity, failures, f"{failures} failures: {check.offends}")
                if failures
                else ("pass", 0, "")
            )
            for check, failures in zip(suite.checks, count(suite), strict=True)
        ]
    except (PySparkException, Py4JJavaError) as exc:
        # An invalid predicate fails before any data is read, so retrying checks singly is cheap.
        if isinstance(exc, AnalysisException) and len(suite.checks) > 1:
            subsuites = (replace(suite, checks=[check]) for check in suite.checks)
            return [
                result
                for subsuite in subsuites
                for result in _run_suite(subsuite, count)
            ]
        outcomes = [("error", 0, str(exc))] * len(suite.checks)
    elapsed_seconds = time.perf_counter() - start_time
    return [
        CheckResult(
            suite.model,
            check.name,
            check.column,
            check.rule,
            status,
            failures,
            message[:MESSAGE_LENGTH],
            elapsed_seconds,
        )
        for check, (status, failures, message) in zip(
            suite.checks, outcomes, strict=True
        )
    ]
