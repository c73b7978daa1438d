"""Shared streaming utilities: exactly-once commits to a store and skew-resistant deduplication."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsift.session import STATE_STORE_SETTINGS, set_defaults
from shopsift.sources.scratch import materialize, scratch_scope
from shopsift.sources.store import Change, Store


class Commit(NamedTuple):
    """A micro-batch's table changes and the metadata (``notes``) to commit with them."""

    changes: Mapping[str, Change]
    notes: Mapping[str, Any]


BatchHandler = Callable[[Store, DataFrame], Mapping[str, Change] | Commit]


def start_commit_stream(
    stream: DataFrame,
    location: str,
    name: str,
    batch_handler: BatchHandler,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Write each micro-batch of new or updated rows as one commit to the store at ``location``.

    The commit metadata records the batch ID, so a batch that Spark replays after a failure is skipped. It also
    records the checkpoint name, so the stream restarts from the beginning if that metadata is removed.
    """
    spark = stream.sparkSession
    metadata_key = f"stream_{name}"
    checkpoint = (
        Store(spark, location).notes.get(metadata_key, {}).get("checkpoint")
        or f"{name}-{uuid.uuid4().hex}"
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Each batch must be evaluated exactly once, even if skipped, for Spark to save its state. Continuing
            # in the outer session restores adaptive query execution, which the streaming session disables.
            materialized_df = materialize(batch_df, spark)
            store = Store(spark, location)
            if batch_id > store.notes.get(metadata_key, {}).get("batch", -1):
                result = batch_handler(store, materialized_df)
                changes, metadata = (
                    result if isinstance(result, Commit) else (result, {})
                )
                store.commit(
                    changes,
                    {
                        **metadata,
                        metadata_key: {"checkpoint": checkpoint, "batch": batch_id},
                    },
                )

    writer = (
        stream_writer(stream, interval).outputMode("update").foreachBatch(commit_batch)
    )
    return writer.start(checkpointLocation=f"{location}/_checkpoints/{checkpoint}")


def stream_writer(stream: DataFrame, interval: timedelta | None) -> DataStreamWriter:
    """Return a writer that triggers every ``interval`` or, without one, processes the available data and stops.

    State is stored in RocksDB rather than on the executor heap, unless the session already configures a state store.
    """
    set_defaults(stream.sparkSession, STATE_STORE_SETTINGS)
    writer = stream.writeStream
    return (
        writer.trigger(processingTime=format_interval(interval))
        if interval
        else writer.trigger(availableNow=True)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's streaming options."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every row by key with no partial aggregation. This adds that map-side
    step, so even a skewed key holding a third of all rows shuffles only one row per batch.
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.Table.from_batches([batch.select(keys)]).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)
