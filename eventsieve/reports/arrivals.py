"""Reports on late and out-of-order event arrivals at the collector."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from eventsieve.functions.clock import HOUR, MICROS_PER_SECOND, micros_between, utc_date
from eventsieve.functions.sql import exprs
from eventsieve.operators.dedup import get_first_arrivals, deduplicate_events
from eventsieve.operators.ordered import with_running_aggregates
from eventsieve.operators.ranks import values_at_ranks
from eventsieve.schema import EVENT_KEY

_INDEX_SLICES_PER_CORE = 4


def daily_lag_profile(
    log: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
    late_seconds: int = HOUR,
) -> DataFrame:
    """Compute exact percentiles of the lag from event time to first arrival, per arrival date."""
    lags = get_first_arrivals(log).selectExpr(
        f"{utc_date('arrival')} AS received_date",
        f"{micros_between('event_time', 'arrival')} AS lag",
    )
    ranks = {
        f"p{percentile}_micros": f"({percentile} * n + 99) div 100"
        for percentile in percentiles
    }
    daily_stats = lags.groupBy("received_date").agg(
        *exprs(
            "count(*) AS event_count",
            "max(lag) AS max_micros",
            f"count_if(lag > {late_seconds * MICROS_PER_SECOND}) AS late_events",
            "count_if(lag < 0) AS future_events",
        )
    )
    return daily_stats.join(
        values_at_ranks(lags, ["received_date"], "lag", **ranks), "received_date"
    ).selectExpr(
        "received_date",
        "event_count",
        *ranks,
        "max_micros",
        "late_events",
        "future_events",
    )


def find_out_of_order_events(log: DataFrame) -> DataFrame:
    """Find events logged after a newer event from the same user, with their lag behind the newest one seen so far."""
    events = _build_index_bucketizer(log).transform(deduplicate_events(log))
    running_max = with_running_aggregates(
        events,
        ["user_id"],
        "int(index_slice)",
        "event_index",
        newest_before=("max", "event_time"),
    )
    return running_max.filter("event_time < newest_before").selectExpr(
        "event_index",
        *EVENT_KEY,
        "newest_before",
        f"{micros_between('event_time', 'newest_before')} AS behind_micros",
    )


def _build_index_bucketizer(log: DataFrame) -> Bucketizer:
    """Build a quantile-based Bucketizer that splits ``event_index`` into roughly equal slices, even if it has gaps."""
    num_slices = (
        _INDEX_SLICES_PER_CORE * log.sparkSession.sparkContext.defaultParallelism
    )
    quantiles = log.approxQuantile(
        "event_index", [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    return Bucketizer(
        splits=sorted({-inf, 0.0, *quantiles, inf}),
        inputCol="event_index",
        outputCol="index_slice",
    )
