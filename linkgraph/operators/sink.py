"""Pushing documents to a search service in batches from the executors.

Each partition opens one client, posts its rows in batches with a bounded
number of attempts, and raises if a batch keeps failing: the Spark task (and
job) then fails and the collection is not committed.  Only after every
partition succeeded does the driver send the single commit.  Clients must
upsert by document key, so a retried task cannot add a document twice.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


class PushFailed(RuntimeError):
    """A batch was refused on every attempt."""


def post_with_retries(client, batch: list[dict], attempts: int, pause: float) -> None:
    last = None
    for attempt in range(attempts):
        try:
            client.post(batch)
            return
        except Exception as exc:
            last = exc
            if attempt + 1 < attempts:
                time.sleep(pause)
    raise PushFailed(f"batch of {len(batch)} documents refused {attempts} times") from last


def push_partition(rows: Iterable, client_factory: Callable[[], object], batch_size: int,
                   attempts: int, pause: float) -> None:
    client = client_factory()
    for batch in itertools.batched((r.asDict(recursive=True) for r in rows), batch_size):
        post_with_retries(client, list(batch), attempts, pause)


def push_documents(df: DataFrame, client_factory: Callable[[], object], *, batch_size: int = 100_000,
                   attempts: int = 3, pause: float = 5.0) -> None:
    """Push every row of ``df`` through clients made by ``client_factory``, then commit once."""
    df.foreachPartition(lambda rows: push_partition(rows, client_factory, batch_size, attempts, pause))
    client_factory().commit()
