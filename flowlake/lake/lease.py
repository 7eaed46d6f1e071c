"""Lease-based locking to prevent concurrent runs of the same job."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from flowlake.lake.files import Folder
from flowlake.lake.journal import ConcurrentWriteError, Journal

LEASE_SECONDS = 300.0
_POLL_SECONDS = 0.5


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def lease(
    folder: Folder, job: str, seconds: float = LEASE_SECONDS, wait: bool = False
) -> Iterator[None]:
    """Hold the job's lease for the duration of a `with` block.

    If another run holds the lease, block when `wait` is set; otherwise raise `LeaseHeldError`.
    A background thread renews the lease. If the run is killed, the lease expires within
    `seconds`, so the next run can start without manual cleanup.
    """
    journal = Journal(folder, f"_leases/{job}")
    while not (seq_num := _try_acquire(journal, seconds)):
        if not wait:
            raise LeaseHeldError(job)
        time.sleep(_POLL_SECONDS)

    def set_expiry(ttl_seconds: float) -> None:
        nonlocal seq_num
        journal.write(seq_num + 1, {"expires": time.time() + ttl_seconds})
        seq_num += 1

    def keep_alive() -> None:
        while not stop_event.wait(seconds / 3):
            set_expiry(seconds)

    stop_event = threading.Event()
    renewal_thread = threading.Thread(target=keep_alive, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        set_expiry(-seconds)


def _try_acquire(journal: Journal, seconds: float) -> int | None:
    """Acquire the lease and return its journal sequence number, or None if it is already held."""
    seq_num = journal.latest()
    if seq_num and journal.read(seq_num)["expires"] > time.time():
        return None
    try:
        journal.write(seq_num + 1, {"expires": time.time() + seconds})
    except ConcurrentWriteError:
        return None
    return seq_num + 1
