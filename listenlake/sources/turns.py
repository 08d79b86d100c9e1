"""File-based table locks for jobs in the same application or in different ones.

A job creates its own empty lock file and acquires the lock if the directory has no other unexpired
lock file. A heartbeat renews the lease while the job runs, so a killed job's lock soon expires.
"""

import random
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from pyspark.sql import SparkSession

from listenlake.sources import files

LEASE_SETTING = "spark.listenlake.leaseSeconds"
DEFAULT_LEASE_S = 120
MAX_BACKOFF_S = 0.5

_held_locks: ContextVar[frozenset[str]] = ContextVar(
    "the turns that this job has", default=frozenset()
)


@contextmanager
def turn(spark: SparkSession, folder: str) -> Iterator[bool]:
    """Wait for and hold a reentrant lock on `folder`. Yield False if this job already holds it."""
    if folder in _held_locks.get():
        yield False
        return
    lock_path = f"{folder}/{uuid.uuid4().hex}"
    stop_event = Event()
    lease_s = float(spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_S)))

    def renew_lease() -> None:
        while not stop_event.wait(lease_s / 4):
            files.touch(spark, lock_path)

    with ExitStack() as stack:
        stack.callback(files.remove_own, spark, lock_path)
        while not _claim_alone(spark, lock_path, lease_s):
            files.remove_own(spark, lock_path)
            time.sleep(random.uniform(0, MAX_BACKOFF_S))
        heartbeat = Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        stack.callback(heartbeat.join)
        stack.callback(stop_event.set)
        stack.callback(_held_locks.reset, _held_locks.set(_held_locks.get() | {folder}))
        yield True


def _claim_alone(spark: SparkSession, claim: str, lease_s: float) -> bool:
    """Try to acquire the lock. Leases use file system time to tolerate clock skew between jobs."""
    folder, _, name = claim.rpartition("/")
    files.touch(spark, claim)
    lock_mtimes = files.get_modification_times(spark, folder)
    now = lock_mtimes.pop(name)
    return all(now - mtime > lease_s for mtime in lock_mtimes.values())
