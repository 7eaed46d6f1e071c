"""Build the silver and gold layers from bronze, with a quality gate before gold."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from functools import partial
from graphlib import TopologicalSorter
from typing import Literal
from uuid import uuid4

from flowlake.jobs.models import MODELS, BuildOptions
from flowlake.lake.warehouse import Warehouse
from flowlake.quality.checks import (
    CheckResult,
    all_checks_passed,
    raise_on_errors,
    record_results,
    run_suites,
    make_scan_counter,
)
from flowlake.quality.ledger import count_new_failures
from flowlake.quality.suites import suites_for
from flowlake.session import run_concurrently

log = logging.getLogger(__name__)

LAYERS = ("silver", "gold")

# With 'error' a failed silver check blocks the gold build; with 'warn' it is only recorded.
QualityGateMode = Literal["error", "warn"]


@dataclass
class BuildReport:
    invocation_id: str = field(default_factory=lambda: str(uuid4()))
    built: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return all_checks_passed(self.checks)


def select_models(target: str | None = None) -> list[str]:
    """Return a layer's models, a model and its ancestors, or all models if `target` is None."""
    if target is None or target in LAYERS:
        return [
            name
            for name, model in MODELS.items()
            if target in (None, model.table.layer)
        ]
    if target not in MODELS:
        raise ValueError(
            f"{target!r} is neither a layer nor one of the models {list(MODELS)}"
        )
    lineage = {
        name for parent in MODELS[target].parents for name in select_models(parent)
    }
    return [name for name in MODELS if name in lineage or name == target]


def build(
    warehouse: Warehouse,
    target: str | Iterable[str] | None = None,
    gate: QualityGateMode = "error",
    options: BuildOptions = BuildOptions(),
    unchecked: Collection[str] = (),
) -> BuildReport:
    """Build and validate a `select_models` target or an explicit list of models.

    Upstream silver models are subject to the quality gate even if this run doesn't build them,
    unless listed in `unchecked`. An incremental build scans only data not yet validated.
    All check results are recorded at the end, even if the gate or a write fails.
    """
    selected = (
        select_models(target)
        if target is None or isinstance(target, str)
        else list(target)
    )
    lineage = {ancestor for name in selected for ancestor in select_models(name)}
    to_check = {
        *selected,
        *lineage.intersection(select_models("silver")).difference(unchecked),
    }
    count_failures = make_scan_counter(warehouse.read)
    if options.incremental:
        count_failures = partial(count_new_failures, warehouse)
    report = BuildReport()
    try:
        for layer in LAYERS:
            layer_models = [
                name for name in selected if MODELS[name].table.layer == layer
            ]
            if gate == "error" and not report.succeeded:
                log.warning("the quality gate is closed, so %s is not built", layer)
                report.skipped += layer_models
                continue
            _write_in_dependency_order(warehouse, layer_models, options)
            report.built += layer_models
            suites = suites_for(to_check.intersection(select_models(layer)))
            report.checks += run_suites(warehouse.spark, suites, count_failures)
    finally:
        record_results(warehouse, report.checks, report.invocation_id)
    raise_on_errors(report.checks)
    return report


def check(warehouse: Warehouse, target: str | None = None) -> BuildReport:
    """Run and record the quality checks for a target's models without rebuilding them."""
    suites = suites_for(select_models(target))
    report = BuildReport(
        checks=run_suites(warehouse.spark, suites, make_scan_counter(warehouse.read))
    )
    record_results(warehouse, report.checks, report.invocation_id)
    raise_on_errors(report.checks)
    return report


def _write_in_dependency_order(
    warehouse: Warehouse, names: Collection[str], options: BuildOptions
) -> None:
    def write_model(name: str) -> None:
        # Jobs share dimension tables. A later job waits for the lock, then builds on the result.
        with warehouse.exclusive(f"model-{name}", wait=True):
            MODELS[name].write(warehouse, options)

    sorter = TopologicalSorter(
        {name: set(MODELS[name].parents) & set(names) for name in names}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(
            warehouse.spark, [partial(write_model, name) for name in ready]
        )
        sorter.done(*ready)
