"""Key-value store sink for ``redis-py``-compatible clients."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from rillwork.frames import force_evaluation

ENTRY_COLUMNS = ("cache_key", "json_value", "hash_name", "hash_value", "ttl_seconds")


@dataclass(frozen=True)
class KeyValueStore:
    """Sets each ``cache_key`` to ``json_value``, and its field in ``hash_name`` to ``hash_value``.

    A null ``hash_value`` deletes the field, and ``ttl_seconds`` applies to both key and hash.
    Each batch must have one row per key, which makes replays idempotent.

    Attributes:
        connect: Client factory. It runs on executors, so it must be picklable.
    """

    connect: Callable[[], Any]

    def write(self, df: DataFrame, batch_id: int) -> None:
        force_evaluation(
            df.select(*ENTRY_COLUMNS).mapInArrow(self._send, "entries bigint")
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as client:
            for batch in batches:
                pipeline = client.pipeline(transaction=False)
                for entry in batch.to_pylist():
                    _queue_commands(pipeline, **entry)
                pipeline.execute()
                yield pa.record_batch({"entries": [batch.num_rows]})


def _queue_commands(
    pipeline, cache_key, json_value, hash_name, hash_value, ttl_seconds
) -> None:
    pipeline.set(cache_key, json_value, ex=ttl_seconds)
    if hash_value is None:
        pipeline.hdel(hash_name, cache_key)
    else:
        pipeline.hset(hash_name, cache_key, hash_value)
    if ttl_seconds is not None:
        pipeline.expire(hash_name, ttl_seconds)
