"""Cache failure counts per table folder so that checks can run incrementally."""

from __future__ import annotations

from contextlib import suppress

from flowlake.lake.journal import ConcurrentWriteError, Journal
from flowlake.lake.warehouse import Warehouse
from flowlake.quality.checks import Suite, count_failures_per_group, make_scan_counter


def count_new_failures(warehouse: Warehouse, suite: Suite) -> list[int]:
    """Return a suite's failure counts for the whole table, scanning only data not yet checked.

    Folders are immutable, so cached counts stay valid until the checks or the models they depend
    on change. Row-wise suites are cached per folder, and other suites for the table as a whole.
    """
    table = warehouse.table(suite.model)
    journal = _journal(warehouse, suite)
    snapshot = table.snapshot()
    version = journal.latest()
    fingerprint = [repr(check) for check in suite.checks]
    fingerprint += [warehouse.table(name).snapshot().content for name in suite.needs]
    entry = journal.read(version) if version else {}
    counts = entry["failures"] if entry.get("context") == fingerprint else {}

    by_folder = suite.row_wise and not snapshot.adopted
    cache_keys = snapshot.folders if by_folder else [snapshot.content]
    if missing_keys := [key for key in cache_keys if key not in counts]:
        if by_folder:
            df = suite.prepare(table.read_folders(missing_keys), warehouse.read)
            counts |= count_failures_per_group(df, suite.checks, "_folder")
        else:
            counts = {snapshot.content: make_scan_counter(warehouse.read)(suite)}
        counts = {key: counts.get(key, [0] * len(suite.checks)) for key in cache_keys}
        # A write conflict is safe to ignore: the concurrent job's counts are equally valid.
        with suppress(ConcurrentWriteError):
            journal.write(version + 1, {"context": fingerprint, "failures": counts})
    return [
        sum(counts[key][index] for key in cache_keys)
        for index in range(len(suite.checks))
    ]


def _journal(warehouse: Warehouse, suite: Suite) -> Journal:
    return Journal(
        warehouse.folder, f"meta/_failures/{suite.model}-{suite.checks[0].name}"
    )
