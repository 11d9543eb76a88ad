"""User journey reports: funnels, transitions and click attribution."""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import DAY, MICROS_PER_SECOND, micros_between, utc_date
from eventsieve.functions.sql import exprs, is_in, quote
from eventsieve.operators.dedup import IS_COMPLETE, distinct_events
from eventsieve.operators.ordered import (
    SLICE_SECONDS,
    with_next_value,
    with_running_aggregates,
)
from eventsieve.operators.visits import (
    VISIT_GAP_SECONDS,
    VISIT_KEY,
    assign_cells_to_visits,
    with_time_cell,
)
from eventsieve.sources.scratch import checkpoint


def daily_funnel(df: DataFrame) -> DataFrame:
    """Count daily visits reaching each step of the strictly ordered view, click, purchase funnel.

    A visit converts if and only if it has a click between its first view and its last purchase, so events
    need no sorting. Duplicates do not affect the result, so ``df`` does not need to be deduplicated first.
    """
    events = df.filter(IS_COMPLETE)
    cells = assign_cells_to_visits(
        events,
        "min(IF(event_type = 'view', event_time, NULL)) AS first_view",
        "max(IF(event_type = 'click', event_time, NULL)) AS last_click",
        "max(IF(event_type = 'purchase', event_time, NULL)) AS last_purchase",
    )
    visits = checkpoint(
        cells.groupBy(*VISIT_KEY).agg(
            *exprs(
                f"{utc_date('min(session_start)')} AS session_date",
                "min(first_view) AS first_view",
                "max(last_click) AS last_click",
                "max(last_purchase) AS last_purchase",
                "min(cell) AS first_cell",
                "max(cell) AS last_cell",
            )
        )
    )
    candidates = visits.filter(
        "least(last_click, last_purchase) > first_view AND last_purchase IS NOT NULL"
    )
    conversions = (
        with_time_cell(distinct_events(events.filter("event_type = 'click'")))
        .join(
            candidates.selectExpr(
                "*", "explode(sequence(first_cell, last_cell)) AS cell"
            ),
            ["user_id", "cell"],
        )
        .filter("event_time > first_view AND event_time < last_purchase")
        .groupBy("session_date")
        .agg(*exprs("count(DISTINCT user_id, session_no) AS buyers"))
    )
    daily_counts = visits.groupBy("session_date").agg(
        *exprs(
            "count(*) AS sessions",
            "count(first_view) AS viewed",
            "count_if(last_click > first_view) AS clicked",
        )
    )
    return daily_counts.join(conversions, "session_date", "left").selectExpr(
        *daily_counts.columns,
        "coalesce(buyers, 0) AS purchased",
        "try_divide(purchased, viewed) AS conversion",
    )


def count_transitions(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count event type transitions within visits, with their mean time gap. A null ``to_type`` marks a visit's end.

    ``events`` must be deduplicated and have an ``event_index``, which breaks ties on event time.
    """
    with_next = with_next_value(
        events,
        "struct(event_time, event_type)",
        "next",
        order="event_time, event_index",
    )
    transitions = with_next.selectExpr(
        "event_type AS from_type",
        f"{micros_between('event_time', 'next.event_time')} AS pause",
        f"IF(pause <= {gap_seconds * MICROS_PER_SECOND}, next.event_type, NULL) AS to_type",
    )
    agg_exprs = (
        "count(*) AS transitions",
        f"avg(IF(to_type IS NULL, NULL, pause)) / {MICROS_PER_SECOND} AS mean_gap_seconds",
    )
    pair_stats = checkpoint(
        transitions.groupBy("from_type", "to_type").agg(*exprs(*agg_exprs))
    )
    totals = pair_stats.groupBy("from_type").agg(*exprs("sum(transitions) AS total"))
    return pair_stats.join(totals, "from_type").selectExpr(
        "from_type",
        "to_type",
        "transitions",
        "transitions / total AS share",
        "mean_gap_seconds",
    )


def last_click_attribution(
    events: DataFrame,
    lookback_seconds: int = DAY,
    click_type: str = "click",
    purchase_type: str = "purchase",
) -> DataFrame:
    """Return each purchase with the user's click count and latest click in the lookback window.

    ``events`` must be deduplicated. To avoid a range join between purchases and clicks, each purchase probes the
    user's running click count at the purchase time and at the start of the lookback, then takes the difference.
    """
    event_micros = "unix_micros(event_time)"
    clicks_and_probes = events.filter(
        is_in("event_type", (click_type, purchase_type))
    ).selectExpr(
        "user_id",
        "event_time",
        f"""inline(IF(event_type = {quote(click_type)},
            array(struct({event_micros} AS moment, 0 AS probe)),
            array(struct({event_micros} AS moment, 1 AS probe),
                  struct({event_micros} - {lookback_seconds * MICROS_PER_SECOND} AS moment, -1 AS probe))))""",
    )
    running_clicks = with_running_aggregates(
        clicks_and_probes,
        ["user_id"],
        f"moment div {SLICE_SECONDS * MICROS_PER_SECOND}",
        "moment, probe = 0",
        clicks=("sum", "int(probe = 0)"),
        latest=("max", "IF(probe = 0, event_time, NULL)"),
    )
    purchases = running_clicks.filter("probe != 0").groupBy("user_id", "event_time")
    return purchases.agg(
        *exprs("sum(probe * clicks) AS clicks_before", "max(latest) AS latest")
    ).selectExpr(
        "user_id",
        "event_time AS purchase_time",
        "IF(clicks_before > 0, latest, NULL) AS click_time",
        f"{micros_between('click_time', 'event_time')} AS delay_micros",
        "clicks_before",
    )
