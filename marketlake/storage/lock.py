"""Lease-based lock that prevents concurrent runs across processes and machines."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.versions import ConcurrentWriteError, VersionedFolder


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def exclusive_run(
    spark: SparkSession, location: Location, timeout_seconds: float = 120
) -> Iterator[None]:
    """Hold the lock at `location` for the duration of the block, or raise `AlreadyRunningError`.

    The lock is acquired by publishing the next lease version, which only one contender can do. The holder sends
    heartbeats, so the lease of a killed run expires after `timeout_seconds` without any cleanup.
    """
    lease = _acquire_lease(VersionedFolder(spark, location), timeout_seconds)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        while not stop_event.wait(timeout_seconds / 5):
            _write_heartbeat(lease)

    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        (lease / "released").write_text("")


def _acquire_lease(leases: VersionedFolder, timeout_seconds: float) -> StoragePath:
    lock_held_error = AlreadyRunningError(
        f"Another run holds the lock at {leases.folder}; if it was killed, wait {timeout_seconds:g} seconds"
    )
    latest_version = leases.latest() or 0
    if latest_version and not (leases.path(latest_version) / "released").exists():
        if (
            time.time() - (leases.path(latest_version) / "heartbeat").modified_at()
            < timeout_seconds
        ):
            raise lock_held_error
    owner = {
        "application": leases.spark.sparkContext.applicationId,
        "token": uuid.uuid4().hex,
    }
    try:
        leases.publish(latest_version + 1, _write_heartbeat, owner)
    except ConcurrentWriteError as error:
        raise lock_held_error from error
    if leases.note(latest_version + 1) != owner:
        raise lock_held_error
    return leases.path(latest_version + 1)


def _write_heartbeat(lease: StoragePath) -> None:
    (lease / "heartbeat").write_text(str(time.time()))
