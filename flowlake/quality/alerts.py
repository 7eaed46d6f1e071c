"""Alerts that require manual intervention. They are returned to the caller and logged as errors.

Attach a handler to the `flowlake.alerts` logger to forward them to email or chat.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.plans.freshness import Downtime, source_freshness
from flowlake.quality.checks import CheckResult, all_checks_passed

log = logging.getLogger("flowlake.alerts")


@dataclass(frozen=True)
class Alert:
    subject: str
    detail: str


def oldest_dead_letters(queue: DataFrame, limit: int = 10) -> DataFrame:
    """Return the oldest dead-letter messages with their rank (`place`) and the `queue_size`."""
    order_by = ["received_at", "message_id", "payload"]
    return (
        queue.orderBy(*order_by)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("place"),
            *queue.columns,
            queue.selectExpr("count(*)").scalar().alias("queue_size"),
        )
    )


def dead_letter_alerts(queue: DataFrame) -> list[Alert]:
    """Emit one alert with the queue size and oldest payloads, unless the queue is empty."""
    oldest = oldest_dead_letters(queue).collect()
    if not oldest:
        return []
    payloads = "\n".join(f"{message.reason}: {message.payload!r}" for message in oldest)
    return _emit_alert(
        "dead_letters", f"{oldest[0].queue_size} are waiting. The oldest:\n{payloads}"
    )


def stale_source_alerts(errors: int, last_error_at: datetime | None) -> list[Alert]:
    """Emit one alert if any freshness check on the status table returned 'error'."""
    if not errors:
        return []
    return _emit_alert(
        "stale_source", f"no recent readings at {errors} check(s), last {last_error_at}"
    )


def check_freshness(
    bronze: DataFrame, as_of: datetime, downtime: Downtime = Downtime()
) -> tuple[str, list[Alert]]:
    """Return the status table's freshness at `as_of`, with an alert if it is 'error'."""
    freshness = source_freshness(bronze, as_of, downtime=downtime).first()
    log.info(
        "freshness is '%s'; the newest reading came at %s",
        freshness.status,
        freshness.last_loaded_at,
    )
    return freshness.status, stale_source_alerts(
        int(freshness.status == "error"), as_of
    )


def failed_check_alerts(results: Iterable[CheckResult]) -> list[Alert]:
    """Emit one alert listing the checks that failed or could not run, if any."""
    failed = [
        f"{result.model}.{result.check_name}"
        for result in results
        if not all_checks_passed([result])
    ]
    return _emit_alert("failed_checks", ", ".join(failed)) if failed else []


def _emit_alert(subject: str, detail: str) -> list[Alert]:
    log.error("%s: %s", subject, detail)
    return [Alert(subject, detail)]
