"""How healthy the raw feeds are. ``checked`` always means the output of ``check_records``."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    bucket_start,
    micros_between,
    slot,
    utc_date,
)
from eventsieve.functions.iso8601 import is_blank
from eventsieve.functions.json_values import top_level_kinds
from eventsieve.functions.sql import exprs, is_in, quote
from eventsieve.operators.counters import count_records_per_event, aggregate_counters
from eventsieve.operators.diagnosis import diagnose
from eventsieve.operators.ordered import over
from eventsieve.operators.partitioning import repartition_by_input_size
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import checkpoint, materialize

SKIP_RATE_LIMIT = 0.1

# Aggregates over checked records.
SKIP_RATE = (
    "count(*) AS total_events",
    "count(reason) AS skipped_events",
    "count(reason) / count(*) AS skip_rate",
)


def time_parse_results(checked: DataFrame, *carry: str) -> DataFrame:
    """Every ``event_time`` that was sent as a string, with its UTC instant or the reason it has none."""
    reason = f"""CASE
        WHEN event_time IS NOT NULL THEN NULL
        WHEN {is_blank("event_time_text")} THEN {quote(schema.TIME_EMPTY)}
        ELSE {quote(schema.TIME_NOT_ISO)} END"""
    strings = checked.filter("event_time_kind = 'string'")
    return strings.selectExpr(
        *carry, "event_time_text AS time_text", "event_time", f"{reason} AS reason"
    )


def diagnose_with_counts(checked: DataFrame, *carry: str) -> DataFrame:
    """``diagnose`` with ``diagnosis_records``, the number of records that share a row's diagnosis."""
    details = materialize(diagnose(checked, *carry))
    counts = details.groupBy("diagnosis").agg(*exprs("count(*) AS diagnosis_records"))
    # Diagnoses come from a fixed list of a few dozen.
    return details.join(counts.hint("broadcast"), "diagnosis").selectExpr(
        *details.columns, "diagnosis_records"
    )


def hourly_skip_rates(checked: DataFrame, limit: float = SKIP_RATE_LIMIT) -> DataFrame:
    """The share of skipped records per hour of arrival, with an ``alert`` where it is above ``limit``."""
    hours = checked.groupBy(
        *exprs(f"{bucket_start('received_at', HOUR)} AS hour_start")
    ).agg(*exprs(*SKIP_RATE))
    return hours.selectExpr("*", f"skip_rate > {limit}D AS alert")


def top_time_failures(checked: DataFrame, samples: int = 5) -> DataFrame:
    """For each way in which times fail, its most frequent raw values and its total."""
    failures = checked.filter(is_in("reason", schema.TIME_REASONS))
    values = failures.groupBy(
        "reason", *exprs("coalesce(event_time_text, 'None') AS raw_value")
    )
    values = checkpoint(values.agg(*exprs("count(*) AS value_count")))
    totals = values.groupBy("reason").agg(*exprs("sum(value_count) AS reason_count"))
    # A rank limit is applied in every task before the shuffle, so the window sees only a few rows of each.
    ranked = values.selectExpr(
        "*", f"row_number() {over(('reason',), 'value_count DESC, raw_value')} AS rank"
    )
    return (
        ranked.filter(f"rank <= {samples}")
        .join(totals, "reason")
        .selectExpr(
            "reason",
            "bigint(rank) AS position",
            "raw_value",
            "value_count",
            "reason_count",
        )
    )


def profile_time_formats(checked: DataFrame) -> DataFrame:
    """The shapes in which each producer writes times, with every digit as 9, and how many of each fail.

    Failing values are nearly all different, but their shapes are few and point at the code to fix.
    """
    shape = "translate(event_time_text, '012345678', '999999999') AS time_format"
    totals = (
        "count(*) AS records",
        "count_if(event_time IS NULL) AS unparsed",
        "min(received_at) AS first_received",
        "max(received_at) AS last_received",
    )
    return (
        checked.filter("event_time_kind = 'string'")
        .groupBy("producer", *exprs(shape))
        .agg(*exprs(*totals))
    )


def find_outages(
    checked: DataFrame, lines: DataFrame, longer_than: int = 2 * HOUR
) -> DataFrame:
    """Periods in which a producer delivered no valid record, with the records skipped meanwhile.

    An outage that lasts until the latest of ``lines`` has no end. Valid records are summarised in
    cells too short to hide an outage, so a producer's records are never put in order.
    """
    marks = materialize(
        checked.filter("producer IS NOT NULL")
        .groupBy(
            "producer",
            *exprs(
                f"{slot('received_at', longer_than)} AS cell",
                "IF(reason IS NULL, NULL, received_at) AS skipped_at",
            ),
        )
        .agg(
            *exprs(
                "min(received_at) AS first_received",
                "max(received_at) AS last_received",
                "count(*) AS records",
            )
        )
    )
    pauses = marks.filter("skipped_at IS NULL").selectExpr(
        "producer",
        "last_received AS outage_start",
        f"lead(first_received) {over(('producer',), 'cell')} AS outage_end",
    )
    until = "coalesce(outage_end, feed_end)"
    outages = pauses.withColumn(
        "feed_end", lines.selectExpr("max(received_at)").scalar()
    ).filter(
        f"{micros_between('outage_start', until)} > {longer_than * MICROS_PER_SECOND}"
    )
    cells = f"explode(sequence({slot('outage_start', longer_than)}, {slot(until, longer_than)})) AS cell"
    skipped = (
        marks.filter("skipped_at IS NOT NULL")
        .join(outages.selectExpr("*", cells), ["producer", "cell"])
        .filter(
            "skipped_at > outage_start AND (outage_end IS NULL OR skipped_at < outage_end)"
        )
    )
    outage = pauses.columns
    counted = outages.selectExpr(*outage, "0L AS records").unionByName(
        skipped.selectExpr(*outage, "records")
    )
    return counted.groupBy(*outage).agg(*exprs("sum(records) AS skipped_events"))


def counters_rollup(checked: DataFrame) -> DataFrame:
    """The run counters per producer and arrival day, per producer, per day and overall.

    An event may come from several producers and on several days. One of its rows is marked to count for each
    producer, one for each day and one overall, so distinct events add up and are never copied for every level.
    """
    group = ("level", "producer", "received_date")
    finest = count_records_per_event(
        checked.selectExpr(
            "*", "producer AS sender", f"{utc_date('received_at')} AS day"
        ),
        "sender",
        "day",
    )
    by_sender = over(EVENT_KEY, "sender")
    marked = repartition_by_input_size(finest, *EVENT_KEY).selectExpr(
        "*",
        f"row_number() {by_sender} = 1 AS for_all",
        f"row_number() {by_sender} = rank() {by_sender} AS for_sender",
        f"row_number() {over((*EVENT_KEY, 'day'), 'sender')} = 1 AS for_day",
    )
    counts = (
        f"count_if({mark} AND event_time IS NOT NULL) AS {mark}"
        for mark in ("for_sender", "for_day", "for_all")
    )
    users = marked.groupBy("sender", "day", "user_id").agg(
        *exprs("sum(records) AS records", "count(event_time) AS for_both", *counts)
    )
    levels = """inline(array(
        struct('producer_day' AS level, sender AS producer, day AS received_date, for_both AS event_count),
        struct('producer' AS level, sender AS producer, date(NULL) AS received_date, for_sender AS event_count),
        struct('day' AS level, string(NULL) AS producer, day AS received_date, for_day AS event_count),
        struct('all' AS level, string(NULL) AS producer, date(NULL) AS received_date, for_all AS event_count)))"""
    # A user has one row per producer and day. With those in one task, the four levels are never shuffled.
    leveled = repartition_by_input_size(users, "user_id").selectExpr(
        "user_id", "records", levels
    )
    totals = exprs("sum(records) AS records", "sum(event_count) AS event_count")
    return aggregate_counters(leveled.groupBy(*group, "user_id").agg(*totals), *group)


def profile_keys(records: DataFrame) -> DataFrame:
    """Which top-level keys each producer sends with which JSON types, how often and when."""
    seen = (
        "count(*) AS records",
        "min(received_at) AS first_received",
        "max(received_at) AS last_received",
    )
    keys = records.selectExpr(
        "producer",
        "received_at",
        f"inline({top_level_kinds('raw')}) AS (json_key, json_type)",
    )
    return keys.groupBy("producer", "json_key", "json_type").agg(*exprs(*seen))


def summarize_skips_per_user(checked: DataFrame) -> DataFrame:
    """For each user named in a skipped record, how much of their activity the summary misses."""
    counts = (
        "count(reason) AS skipped_events",
        "count_if(reason IS NULL) AS valid_events",
    )
    users = (
        checked.filter("user_id IS NOT NULL").groupBy("user_id").agg(*exprs(*counts))
    )
    return users.filter("skipped_events > 0").selectExpr(
        "*",
        "skipped_events / (skipped_events + valid_events) AS lost_share",
        "valid_events > 0 AS has_session",
    )


def reconcile_feeds(line_events: DataFrame, upload_events: DataFrame) -> DataFrame:
    """Per event date, the distinct events that came only as lines, only in uploads, or both ways."""
    tagged = line_events.selectExpr(*EVENT_KEY, "true AS by_line").unionByName(
        upload_events.selectExpr(*EVENT_KEY, "false AS by_line")
    )
    events = tagged.groupBy(*EVENT_KEY).agg(
        *exprs("max(by_line) AS in_lines", "max(NOT by_line) AS in_uploads")
    )
    return events.groupBy(*exprs(f"{utc_date('event_time')} AS event_date")).agg(
        *exprs(
            "count_if(NOT in_uploads) AS only_lines",
            "count_if(NOT in_lines) AS only_uploads",
            "count_if(in_lines AND in_uploads) AS in_both",
        )
    )
