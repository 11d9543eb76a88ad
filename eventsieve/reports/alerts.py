"""Anomaly detection for event types, users and time buckets. ``events`` must be deduplicated and complete."""

from math import sqrt

from pyspark.sql import DataFrame

from eventsieve.functions.clock import DAY, MICROS_PER_SECOND, MINUTE, slot, utc_date
from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import over
from eventsieve.operators.trend import BUCKET_SECONDS
from eventsieve.sources.scratch import checkpoint, create_local_dataframe

_WINDOWS_PER_SLICE = 10


def find_unknown_types(events: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return event types not in ``allowlist``, with event and user counts, first and last seen times, and share."""
    per_user = events.groupBy("event_type", "user_id").agg(
        *exprs(
            "count(*) AS event_count",
            "min(event_time) AS first_seen",
            "max(event_time) AS last_seen",
        )
    )
    agg_exprs = (
        "sum(event_count) AS event_count",
        "count(*) AS users",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    )
    type_stats = checkpoint(per_user.groupBy("event_type").agg(*exprs(*agg_exprs)))
    unknown = type_stats.join(allowlist.select("event_type"), "event_type", "left_anti")
    return unknown.withColumn(
        "share",
        unknown.event_count / type_stats.selectExpr("sum(event_count)").scalar(),
    )


def suggest_type_corrections(events: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Fuzzy-match unknown event types against ``allowlist`` and return the best match as ``meant``.

    Types are normalized to lowercase letters and digits. They match if they differ by at most one insertion,
    deletion, substitution or adjacent transposition. Matching types are equal after at most one deletion from
    each, so the deletion variants serve as join keys and only types that share a variant are compared.
    """
    norm_expr = r"lower(regexp_replace(event_type, '[^\\p{L}\\p{N}]', ''))"
    allowed = allowlist.selectExpr(
        "event_type AS meant", f"{norm_expr} AS meant_letters"
    ).filter("meant_letters != ''")
    unknown = (
        events.groupBy("event_type")
        .agg(*exprs("count(*) AS event_count"))
        .join(allowlist.select("event_type"), "event_type", "left_anti")
        .withColumn(
            "longest", allowed.selectExpr("max(length(meant_letters))").scalar()
        )
        .selectExpr("*", f"{norm_expr} AS letters")
        .filter("letters != '' AND length(letters) <= longest + 1")
    )

    def explode_variants(df: DataFrame, column: str) -> DataFrame:
        delete_char = (
            f"place -> concat(left({column}, place), substring({column}, place + 2))"
        )
        return df.selectExpr(
            "*",
            f"explode(transform(sequence(0, length({column})), {delete_char})) AS variant",
        )

    candidates = explode_variants(unknown, "letters").join(
        explode_variants(allowed, "meant_letters"), "variant"
    )
    transposed = (
        "overlay(letters PLACING reverse(substring(letters, place, 2)) FROM place)"
    )
    candidates = candidates.filter(
        "levenshtein(letters, meant_letters) <= 1"
        f" OR exists(sequence(1, length(letters)), place -> {transposed} = meant_letters)"
    )
    closest_expr = "min(struct(letters != meant_letters AS is_typo, meant)) AS closest"
    best_matches = candidates.groupBy("event_type", "event_count").agg(
        *exprs(closest_expr)
    )
    return best_matches.selectExpr(
        "event_type", "closest.meant", "closest.is_typo", "event_count"
    )


def detect_daily_spikes(
    events: DataFrame, min_events: int = 20, deviations: float = 5
) -> DataFrame:
    """Find days when a user's event count is over ``deviations`` median absolute deviations above their median."""
    daily_counts = events.groupBy(
        "user_id", *exprs(f"{utc_date('event_time')} AS event_date")
    ).agg(*exprs("count(*) AS event_count"))
    # Window partitions stay small: one row per active day for each user.
    user_window = "OVER (PARTITION BY user_id)"
    return (
        daily_counts.selectExpr("*", f"max(event_count) {user_window} AS busiest")
        .filter(f"busiest >= {min_events}")
        .selectExpr(
            "* EXCEPT (busiest)", f"median(event_count) {user_window} AS median_count"
        )
        .selectExpr(
            "*", f"median(abs(event_count - median_count)) {user_window} AS mad"
        )
        .filter(
            f"event_count >= {min_events} AND event_count > median_count + {deviations}D * greatest(mad, 1)"
        )
    )


def compute_peak_rates(
    events: DataFrame, window_seconds: int = MINUTE, bot_threshold: int = 30
) -> DataFrame:
    """Find each user's peak sliding-window event count and flag counts above ``bot_threshold``.

    Each window starts at one of the user's events. Events are partitioned by user and time slice, and each
    slice overlaps the next by one window length. A window's count is the difference of two running counts,
    which takes linear time regardless of event density.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    slice_seconds = window_seconds * _WINDOWS_PER_SLICE
    in_overlap = f"pmod(unix_seconds(event_time), {slice_seconds}) < {window_seconds}"
    sliced = events.selectExpr(
        "*", f"explode(IF({in_overlap}, array(0, 1), array(0))) AS lent"
    ).selectExpr(
        "user_id",
        "lent",
        "unix_micros(event_time) AS moment",
        f"{slot('event_time', slice_seconds)} - lent AS slice",
    )

    def running_count(bound: str) -> str:
        return f"count(*) {over(('user_id', 'slice'), 'moment', f'RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}')}"

    window_counts = sliced.selectExpr(
        "*",
        f"{running_count(f'{window_micros - 1} FOLLOWING')} - {running_count('1 PRECEDING')} AS in_window",
    )
    earliest = (
        window_counts.filter("lent = 0")
        .groupBy("user_id", "in_window")
        .agg(*exprs("min(moment) AS moment"))
    )
    return earliest.groupBy("user_id").agg(
        *exprs(
            "max(in_window) AS peak_events",
            "timestamp_micros(max_by(moment, in_window)) AS peak_start",
            f"max(in_window) > {bot_threshold} AS too_fast",
        )
    )


def detect_trend_spikes(
    counts: DataFrame,
    baseline: int = DAY // BUCKET_SECONDS,
    min_events: int = 5,
    deviations: int = 4,
) -> DataFrame:
    """Find ``count_trend`` buckets more than ``deviations`` standard deviations above the rolling mean.

    The statistics cover the preceding ``baseline`` buckets, including empty ones. Empty buckets add nothing to
    a sum and cannot be spikes, so no gap filling is needed. Each type's first ``baseline`` buckets are not
    evaluated. The comparison uses exact integer arithmetic to avoid rounding errors at the threshold.
    """
    count = "cast(event_count AS DECIMAL(38))"
    lookback_seconds = baseline * BUCKET_SECONDS

    def preceding_window(seconds: int) -> str:
        return over(
            ("event_type",),
            "second",
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds} PRECEDING",
        )

    def baseline_sum(value: str) -> str:
        return f"coalesce(sum({value}) {preceding_window(1)}, 0) - coalesce(sum({value}) {preceding_window(lookback_seconds + 1)}, 0)"

    baseline_stats = counts.selectExpr(
        "*", "unix_seconds(bucket_start) AS second"
    ).selectExpr(
        *counts.columns,
        f"{baseline_sum(count)} AS total",
        f"{baseline_sum(f'{count} * {count}')} AS squares",
        f"count(*) {preceding_window(lookback_seconds)} > 0 AS has_baseline",
    )
    excess = f"({baseline} * {count} - total)"
    scaled_variance = f"({baseline} * squares - total * total)"
    spikes = baseline_stats.filter("has_baseline").filter(
        f"event_count >= {min_events} AND {excess} > 0 AND {excess} * {excess} > {deviations**2} * {scaled_variance}"
    )
    return spikes.selectExpr(
        *counts.columns,
        f"double(total) / {baseline} AS baseline_mean",
        f"sqrt({scaled_variance}) / {baseline} AS baseline_stddev",
    )


def detect_outlier_users(events: DataFrame, deviations: int = 4) -> DataFrame:
    """Find users with unusually high event counts by iterative sigma clipping, so large outliers cannot mask others.

    Users with equal counts are clipped together, so clipping runs on the histogram of counts. N events
    have at most sqrt(2N) distinct counts, which makes the histogram small enough to collect to the driver.
    """
    user_counts = checkpoint(
        events.groupBy("user_id").agg(*exprs("count(*) AS event_count"))
    )
    histogram = sorted(map(tuple, user_counts.groupBy("event_count").count().collect()))
    outliers = create_local_dataframe(
        events.sparkSession,
        _sigma_clip(histogram, deviations),
        "event_count BIGINT, round_no BIGINT, threshold DOUBLE",
    )
    return user_counts.join(outliers, "event_count").selectExpr(
        "user_id", *outliers.columns
    )


def _sigma_clip(
    histogram: list[tuple[int, int]], deviations: int
) -> list[tuple[int, int, float]]:
    """Return ``(count, round_no, threshold)`` for each count clipped from an ascending ``(count, users)`` list."""
    clipped, round_no = [], 1
    while histogram:
        n, total, sum_squares = (
            sum(num_users * count**power for count, num_users in histogram)
            for power in range(3)
        )
        squared_limit = deviations**2 * (n * sum_squares - total**2)
        outliers = [
            count
            for count, _ in histogram
            if n * count > total and (n * count - total) ** 2 > squared_limit
        ]
        if not outliers:
            break
        clipped += [
            (count, round_no, (total + sqrt(squared_limit)) / n) for count in outliers
        ]
        histogram, round_no = histogram[: -len(outliers)], round_no + 1
    return clipped
