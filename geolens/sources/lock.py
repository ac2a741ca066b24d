"""One active run per output folder, also after a run was stopped.

A run claims the folder by creating the next numbered file in
``<folder>/_running``. Creating fails if the file exists, so of several runs
only one gets a number. The holder of the highest number is the active run
and rewrites its file every minute. A new run that finds a claim watches it: if
the file changes, the other run is alive and the new one gives up; if it stays
unchanged for :data:`LAPSE_SECONDS`, the other run was stopped and the next
number is free to take. When the run that took over ends, it leaves a file
``<number>.ended``, which retires that claim and all before it, so only the first
run after a stop has to wait. Only the store's own times are compared with each other,
so clocks need not agree.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from geolens.sources.lake import _fs

RENEW_SECONDS = 60.0
LAPSE_SECONDS = 200.0
_ENDED = ".ended"


def _claims(spark: SparkSession, root: str) -> tuple[list[tuple[int, int]], int]:
    """Numbers of the claims in force and when their files last changed, and the last retired number."""
    fs, p = _fs(spark, root)
    files = [(s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(p)]
    retired = max((int(name.removesuffix(_ENDED)) for name, _ in files if name.endswith(_ENDED)), default=0)
    return sorted((int(name), time) for name, time in files if name.isdigit() and int(name) > retired), retired


def _newest_claim(spark: SparkSession, root: str) -> tuple[int, int]:
    """Highest number in force and when its file last changed; zeros if there is none."""
    return max(_claims(spark, root)[0], default=(0, 0))


def _claim(spark: SparkSession, root: str, folder: str) -> str:
    seen, since = _newest_claim(spark, root), time.monotonic()
    while seen[0] and time.monotonic() - since < LAPSE_SECONDS:
        time.sleep(min(5.0, LAPSE_SECONDS / 10))
        now = _newest_claim(spark, root)
        if now[0] < seen[0]:  # released meanwhile
            seen, since = now, time.monotonic()
        elif now != seen:
            raise RuntimeError(f"another refresh is running on {folder}")
    path = f"{root}/{max(seen[0], _claims(spark, root)[1]) + 1}"
    fs, p = _fs(spark, path)
    try:
        fs.create(p, False).close()
    except Exception as e:  # another run took the number first
        raise RuntimeError(f"another refresh is running on {folder}") from e
    return path


@contextmanager
def active_run(spark: SparkSession, folder: str) -> Iterator[Callable[[], None]]:
    """Hold ``folder`` for the time of a ``with`` block.

    Gives a function that raises if another run has taken over meanwhile, as
    happens after a pause longer than the lapse. Call it before publishing.
    """
    root = f"{folder.rstrip('/')}/_running"
    fs, p = _fs(spark, root)
    fs.mkdirs(p)
    path = _claim(spark, root, folder)
    claim = _fs(spark, path)[1]
    done = threading.Event()

    def renew() -> None:
        while not done.wait(RENEW_SECONDS):
            fs.create(claim, True).close()

    def check() -> None:
        if not path.endswith(f"/{_newest_claim(spark, root)[0]}"):
            raise RuntimeError(f"another refresh has taken over {folder}")

    thread = threading.Thread(target=renew, daemon=True)
    thread.start()
    try:
        yield check
    finally:
        done.set()
        thread.join()
        number = int(path.rsplit("/", 1)[1])
        if any(other < number for other, _ in _claims(spark, root)[0]):  # left by stopped runs
            fs.create(_fs(spark, path + _ENDED)[1], True).close()
        fs.delete(claim, False)
