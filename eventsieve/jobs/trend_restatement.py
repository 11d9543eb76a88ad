"""Publish trend counts shortly after each bucket closes, then restate them for late-arriving events."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import HOUR, bucket_start
from eventsieve.functions.sql import exprs
from eventsieve.operators.dedup import get_first_arrivals
from eventsieve.operators.trend import BUCKET_SECONDS
from eventsieve.sources.scratch import checkpoint
from eventsieve.sources.store import Store, Table

_BUCKET_KEY = ("bucket_start", "event_type")

TREND = Table("trend", schema.TREND, key=_BUCKET_KEY)
CORRECTIONS = Table(
    "corrections",
    "bucket_start TIMESTAMP, event_type STRING, published_count BIGINT, final_count BIGINT, last_arrival TIMESTAMP",
    key=_BUCKET_KEY,
)


def count_by_deadline(
    log: DataFrame, wait_seconds: int = HOUR, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count distinct events per bucket and event type, both as of the publication deadline and in total."""
    events = get_first_arrivals(log).selectExpr(
        "*", f"{bucket_start('event_time', bucket_seconds)} AS bucket_start"
    )
    is_on_time = f"unix_seconds(arrival) < unix_seconds(bucket_start) + {bucket_seconds + wait_seconds}"
    aggs = (
        f"count_if({is_on_time}) AS published_count",
        "count(*) AS final_count",
        "max(arrival) AS last_arrival",
    )
    return checkpoint(events.groupBy(*_BUCKET_KEY).agg(*exprs(*aggs)))


def publish_trend(store: Store, counts: DataFrame) -> None:
    """Insert the buckets missing from the trend table, with their counts as of the publication deadline."""
    unpublished = counts.filter("published_count > 0").join(
        store.read(TREND), list(_BUCKET_KEY), "left_anti"
    )
    store.commit(
        add={TREND: unpublished.withColumnRenamed("published_count", "event_count")}
    )


def correct_trend(store: Store, counts: DataFrame) -> None:
    """Upsert the buckets whose counts increased after publication. Counts are absolute, so this is idempotent."""
    corrections = counts.filter("final_count > published_count")
    store.commit(
        add={
            TREND: corrections.withColumnRenamed("final_count", "event_count"),
            CORRECTIONS: corrections,
        }
    )
