"""Hourly event count forecasting based on daily and weekly seasonality.

Seasonality is a day-of-week level times an hour-of-day factor, estimated from all event types pooled so
that rare types benefit from the data of frequent ones. Bursts are not seasonal, so they are capped before
fitting and the mean excess is added back uniformly to every hour.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from eventsieve.functions.clock import (
    HOUR,
    bucket_start,
    timestamp_literal,
    slot,
    utc_date,
)
from eventsieve.functions.sql import exprs, is_in, quote
from eventsieve.operators.ordered import over
from eventsieve.schema import MAIN_TYPES
from eventsieve.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def forecast_hours(
    events: DataFrame,
    cutoff: datetime,
    event_types: Sequence[str] = MAIN_TYPES,
    history_weeks: int = 4,
    horizon_days: int = 7,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts of deduplicated events per type and hour, starting at ``cutoff``.

    ``cutoff`` must fall on an hour boundary.
    """
    start = timestamp_literal(cutoff - timedelta(weeks=history_weeks))
    end = timestamp_literal(cutoff + timedelta(days=horizon_days))
    filtered_events = events.filter(
        f"{is_in('event_type', event_types)} AND event_time >= {start} AND event_time < {end}"
    )
    counts = filtered_events.groupBy(
        *exprs(f"{bucket_start('event_time', HOUR)} AS hour_start"), "event_type"
    ).count()
    grid = events.sparkSession.range(
        0, (history_weeks * 7 + horizon_days) * 24, numPartitions=1
    ).selectExpr(
        f"timestamp_seconds(unix_seconds({start}) + id * {HOUR}) AS hour_start",
        f"explode(array({', '.join(map(quote, event_types))})) AS event_type",
    )
    # From here on there is one row per type and hour, regardless of event volume.
    hourly_counts = grid.join(counts, ["hour_start", "event_type"], "left").selectExpr(
        *grid.columns,
        "coalesce(count, 0) AS actual",
        f"IF(hour_start < {timestamp_literal(cutoff)}, actual, NULL) AS known",
        f"weekday({utc_date('hour_start')}) AS weekday",
        "weekday >= 5 AS weekend",
        f"pmod({slot('hour_start', HOUR)}, 24) AS hour",
    )
    return checkpoint(
        _with_forecast(hourly_counts)
        .filter("known IS NULL")
        .select(*grid.columns, "actual", "forecast", "flat_mean")
    )


def report_errors(forecasts: DataFrame, path: str) -> dict:
    """Write, log and return the sum of squared errors for ``forecast_hours`` and for a per-type mean baseline."""
    errors = forecasts.selectExpr(
        "sum(pow(actual - forecast, 2)) AS squared_error",
        "sum(pow(actual - flat_mean, 2)) AS flat_mean_squared_error",
    )
    errors.write.json(path)
    report = errors.first().asDict()
    log.info("Forecast errors in %s: %s", path, report)
    return report


def _with_forecast(hourly_counts: DataFrame) -> DataFrame:
    def avg_over(expression: str, *partition_cols: str) -> str:
        return f"avg({expression}) OVER (PARTITION BY {', '.join(('event_type', *partition_cols))})"

    pooled = hourly_counts.selectExpr(
        "*", "sum(known) OVER (PARTITION BY hour_start) AS total"
    )
    # Cap each hourly total at twice the mean for that hour of day, plus a margin for Poisson noise.
    capped = pooled.selectExpr("*", f"{avg_over('total', 'hour')} AS usual").selectExpr(
        "*", "2 * usual + 3 * sqrt(usual) AS cap", "IF(total > cap, cap, total) AS calm"
    )
    # Four weeks is a small sample, so smooth over adjacent hours and shrink each day to its weekday/weekend mean.
    time_window = over(("event_type",), "hour_start")
    neighbour_sum = f"coalesce(lag(calm) {time_window}, calm) + coalesce(lead(calm) {time_window}, calm)"
    fitted = capped.selectExpr(
        "*", f"(2 * calm + {neighbour_sum}) / 4 AS smooth"
    ).selectExpr(
        "*",
        f"{avg_over('known')} AS flat_mean",
        f"try_divide({avg_over('known')}, {avg_over('total')}) AS type_share",
        f"({avg_over('calm', 'weekday')} + {avg_over('calm', 'weekend')}) / 2 AS day_level",
        f"try_divide({avg_over('smooth', 'hour')}, {avg_over('smooth')}) AS hour_factor",
        f"{avg_over('total - calm')} AS bursts",
    )
    return fitted.selectExpr(
        "*", "coalesce(type_share * (day_level * hour_factor + bursts), 0) AS forecast"
    )
