"""Shared helpers for streaming jobs: on-time event filtering and exactly-once sinks."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventsieve.functions.clock import DAY, MICROS_PER_SECOND, micros_between
from eventsieve.operators.dedup import IS_COMPLETE
from eventsieve.schema import EVENT_KEY
from eventsieve.session import default_settings
from eventsieve.sources.filesystem import qualify_path, remove_own_folder
from eventsieve.sources.scratch import short_lived_tables
from eventsieve.sources.store import Store

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Number of recent commits to retain. A stream deletes a folder it wrote once none of these references it.
KEPT_COMMITS = 100

# Spark's watermark starts at 1970 and would drop all earlier rows, so timestamps are shifted forward by this offset.
_WATERMARK_OFFSET_MICROS = 800_000 * DAY * MICROS_PER_SECOND

_IS_COMPLETE_ROW = f"({IS_COMPLETE} AND received_at IS NOT NULL)"

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Default settings for new streams, unless overridden in the session.
_DEFAULTS = {
    # State grows with traffic, so it is kept off-heap and checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for the watermark, so an empty batch would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a mounted filesystem a plain rename is atomic, and Spark's default manager spawns several processes per rename.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob:
    """A handle to the running streaming queries of one job."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output folder resumes it."""
        for query in self.queries:
            query.stop()


def is_on_time(tolerance_seconds: int) -> str:
    """Build a SQL predicate for complete rows received within the tolerance before or after their event time."""
    lag = micros_between("event_time", "received_at")
    return f"({_IS_COMPLETE_ROW} AND abs({lag}) <= {tolerance_seconds * MICROS_PER_SECOND})"


def to_watermark_time(time: str) -> str:
    """Build SQL that shifts ``time`` for watermarking, so year 1 falls after 1970 and UTC day boundaries are kept."""
    return f"timestamp_micros(unix_micros({time}) + {_WATERMARK_OFFSET_MICROS})"


def from_watermark_time(watermark_time: str) -> str:
    """Build SQL that reverses the shift applied by ``to_watermark_time``."""
    return (
        f"timestamp_micros(unix_micros({watermark_time}) - {_WATERMARK_OFFSET_MICROS})"
    )


def on_time_events(log_df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the deduplicated on-time events of a stream in ``received_at`` order, watermarked on ``clock``.

    Rows outside the tolerance are filtered out first, so clock skew cannot advance the watermark. One on-time row
    may be early by the full tolerance and the next equally late, so a delay just over twice the tolerance drops none.
    """
    on_time_df = deduplicate_within_batches(
        log_df.filter(is_on_time(tolerance_seconds))
    )
    shifted_df = on_time_df.selectExpr(
        "*", f"{to_watermark_time('event_time')} AS clock"
    )
    watermarked_df = shifted_df.withWatermark(
        "clock", f"{2 * tolerance_seconds + 1} seconds"
    )
    return watermarked_df.dropDuplicates(["user_id", "clock", "event_type"])


def deduplicate_within_batches(log_df: DataFrame) -> DataFrame:
    """Deduplicate events within each Arrow batch, keeping the latest ``received_at``.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the shuffle,
    so every duplicate of a hot key would otherwise go to one task.
    """
    key_columns = list(EVENT_KEY)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = (
                pa.table(batch)
                .group_by(key_columns, use_threads=False)
                .aggregate([("received_at", "max")])
            )
            yield from deduplicated.select(
                [*key_columns, "received_at_max"]
            ).rename_columns(batch.column_names).to_batches()

    events_df = log_df.select(*key_columns, "received_at")
    return events_df.mapInArrow(deduplicate, events_df.schema)


def start_side_output(
    log_df: DataFrame, tolerance_seconds: int, root: str, trigger: Trigger
) -> StreamingQuery:
    """Append the rows rejected by ``on_time_events`` to ``<root>/set_aside``, with the rejection reason."""
    reason_expr = f"IF({_IS_COMPLETE_ROW}, IF(received_at > event_time, 'late', 'early'), 'incomplete')"
    rejected_df = log_df.filter(f"NOT {is_on_time(tolerance_seconds)}").selectExpr(
        "*", f"{reason_expr} AS reason"
    )
    return start_append_sink(rejected_df, root, "set_aside", trigger)


def start_append_sink(
    df: DataFrame, root: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to the Parquet table ``<root>/<name>``, exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{root}/{name}")
    return _start_query(df.sparkSession, writer, f"{root}/_checkpoints/{name}", trigger)


def start_commit_sink(
    df: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, Store], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Use ``apply_batch`` to write each micro-batch as one commit to the store at ``root``, exactly once.

    The commit records the batch ID, so a batch that Spark replays after a restart is skipped.
    """
    written_folders = set()
    recent_snapshots = deque(maxlen=KEPT_COMMITS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root, batch=batch_id)
        if batch_id <= store.last_batch:
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables(store.spark):
            apply_batch(batch_df, store)
        written_folders.update(store.written)
        recent_snapshots.append(store.listed_folders())
        for folder in written_folders.difference(*recent_snapshots):
            remove_own_folder(store.spark, folder)
            written_folders.remove(folder)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, f"{root}/_checkpoints/store", trigger)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoints: str, trigger: Trigger
) -> StreamingQuery:
    is_mounted = qualify_path(spark, checkpoints).startswith("file:")
    with default_settings(
        spark, _DEFAULTS | (_MOUNTED_FOLDER_DEFAULTS if is_mounted else {})
    ):
        return (
            writer.option("checkpointLocation", checkpoints).trigger(**trigger).start()
        )
