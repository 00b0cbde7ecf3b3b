"""A writer's lease: the sole right to change something in shared storage, held by a small file.

The file is created only if it is not there yet, and its holder rewrites it every few seconds. Others
wait while it changes. If it stays the same for ``seconds``, its holder has died and the next writer
goes ahead under a lease with a higher number. Only a waiting writer's own clock counts, so the
machines' clocks need not agree.
"""

from __future__ import annotations

import threading
import time
import uuid
from types import TracebackType

from pyspark.sql import SparkSession

from ordermart.sources import fs

LEASE_SECONDS = 60.0


class LeaseLost(RuntimeError):
    """Another writer took this one for dead and went ahead."""


def lease_files(names: list[str], name: str) -> list[str]:
    """The leases called ``name`` among a folder's file names, the latest last."""
    return sorted(n for n in names if n.startswith(f"{name}-") and n[len(name) + 1 :].isdigit())


class Lease:
    """Use as a context manager; ``name`` must start with ``_`` so that readers of tables pass over it."""

    def __init__(self, spark: SparkSession, folder: str, name: str, seconds: float | None = None):
        self.spark, self.folder, self.name = spark, folder, name
        self.seconds = LEASE_SECONDS if seconds is None else seconds
        self.path = ""
        self._done = threading.Event()

    def __enter__(self) -> Lease:
        seen, since = None, time.monotonic()
        while True:
            held = lease_files(fs.list_names(self.spark, self.folder), self.name)
            state = (held[-1], fs.modified(self.spark, f"{self.folder}/{held[-1]}")) if held else None
            if state != seen:
                seen, since = state, time.monotonic()
            if not held or time.monotonic() - since > self.seconds:
                number = int(held[-1].rsplit("-", 1)[1]) + 1 if held else 0
                self.path = f"{self.folder}/{self.name}-{number:06d}"
                if fs.create_new(self.spark, self.path):
                    break
            time.sleep(min(0.2, self.seconds / 10))
        self._beat = threading.Thread(target=self._keep_fresh, daemon=True)
        self._beat.start()
        return self

    def _keep_fresh(self) -> None:
        while not self._done.wait(self.seconds / 6):
            if self.is_held():
                fs.touch(self.spark, self.path)

    def is_held(self) -> bool:
        """Whether no other writer has gone ahead."""
        held = lease_files(fs.list_names(self.spark, self.folder), self.name)
        return bool(held) and f"{self.folder}/{held[-1]}" == self.path

    def check(self) -> None:
        """Raise :class:`LeaseLost` if another writer has gone ahead."""
        if not self.is_held():
            raise LeaseLost(f"the lease {self.path} was taken over")

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self._done.set()
        self._beat.join()
        if not self.is_held():
            return
        if kind is None:
            # The work is complete, so what dead writers left open is settled too.
            for name in lease_files(fs.list_names(self.spark, self.folder), self.name)[:-1]:
                fs.rename(self.spark, f"{self.folder}/{name}", f"{self.folder}/_ended{name}-{uuid.uuid4().hex[:12]}")
        fs.remove_own(self.spark, self.path)
