"""Lease-based locking that allows one active run per warehouse."""

from __future__ import annotations

import logging
import time
from datetime import timedelta
from threading import Event, Thread

from py4j.protocol import Py4JError

from ledgerhouse.sources.filesystem import Location

log = logging.getLogger(__name__)

# An active run renews its lease at this interval. A run with no heartbeat for much longer is presumed to have crashed.
RENEWAL_INTERVAL = timedelta(seconds=30)
STALE_AFTER = timedelta(minutes=5)

_RELEASED = "released"


class RunInProgress(RuntimeError):
    """Raised when another run holds the warehouse lease."""


class Lease:
    """An exclusive write lock on a warehouse, held and renewed for the duration of a ``with`` block.

    Leases are numbered folders. Only one run can claim the next number, and it may try only when the latest
    lease is released or stale. If a lease is taken over, ``confirm`` raises to stop its previous holder.
    """

    def __init__(
        self,
        folder: Location,
        stale_after: timedelta = STALE_AFTER,
        renew_every: timedelta = RENEWAL_INTERVAL,
    ):
        self._folder = folder
        self._stale_after = stale_after
        self._number = 0
        self._ended = Event()
        self._heartbeat = Thread(
            target=self._renew, args=[renew_every.total_seconds()], daemon=True
        )

    def __enter__(self) -> Lease:
        latest_number = max(map(int, self._folder.names()), default=0)
        if latest_number and self._is_held(self._slot(latest_number)):
            raise RunInProgress(f"Another run holds {self._slot(latest_number).path}")
        self._number = latest_number + 1
        if not self._slot(self._number).claim():
            raise RunInProgress("Another run started at the same moment")
        self._heartbeat.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._ended.set()
        self._heartbeat.join()
        (self._slot(self._number) / _RELEASED).create()

    def confirm(self) -> None:
        """Raise ``RunInProgress`` if a newer lease has superseded this one."""
        if self._slot(self._number + 1).exists():
            raise RunInProgress("Another run has taken over")

    def _renew(self, interval: float) -> None:
        while not self._ended.wait(interval):
            try:
                self._slot(self._number).touch()
            except Py4JError:
                log.warning(
                    "The lease could not be renewed, and will be tried again",
                    exc_info=True,
                )

    def _is_held(self, slot: Location) -> bool:
        is_fresh = time.time() - slot.modified_at() < self._stale_after.total_seconds()
        return is_fresh and not (slot / _RELEASED).exists()

    def _slot(self, number: int) -> Location:
        return self._folder / f"{number:08d}"
