"""Incremental upload ingestion, with a ledger that records what each file added."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.sql import exprs
from eventsieve.jobs.history import event_table, with_is_new
from eventsieve.jobs.run import process_each_upload
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import cached, materialize
from eventsieve.sources.store import Store, Table

EVENTS = event_table("upload_id BIGINT")
QUARANTINE = Table("quarantine", f"upload_id BIGINT, {schema.SKIPPED}")
LEDGER = Table(
    "ledger",
    "upload_id BIGINT, status STRING, repeat_of BIGINT,"
    " records BIGINT, skipped BIGINT, new_events BIGINT, sha256 STRING",
)


def ingest_uploads(store: Store, uploads: DataFrame, commits: int = 1) -> None:
    """Ingest the uploads not yet in the ledger, in ``upload_id`` order.

    A large backlog can be split into several ``commits`` of roughly equal size, so that an interruption loses
    at most one batch of work. The resulting ledger is the same either way.
    """
    pending = _get_pending_uploads(store, uploads.select("upload_id"), "true")
    percentiles = (
        f"array({', '.join(f'{i / commits}D' for i in range(1, commits + 1))})"
    )
    start_id, max_id, upper_bounds = pending.selectExpr(
        "min(upload_id)",
        "max(upload_id)",
        f"percentile_approx(upload_id, {percentiles})",
    ).first()
    if start_id is None:
        return
    for end_id in sorted(
        {*(bound for bound in upper_bounds[:-1] if start_id <= bound < max_id), max_id}
    ):
        _ingest(
            store,
            _get_pending_uploads(
                store, uploads, f"upload_id >= {start_id} AND upload_id <= {end_id}"
            ),
        )
        start_id = end_id + 1


def _get_pending_uploads(store: Store, uploads: DataFrame, id_filter: str) -> DataFrame:
    return uploads.filter(id_filter).join(
        store.read(LEDGER).filter(id_filter).select("upload_id"),
        "upload_id",
        "left_anti",
    )


def _ingest(store: Store, uploads: DataFrame) -> None:
    statuses = materialize(_classify_uploads(uploads, store.read(LEDGER)))
    runs = process_each_upload(
        uploads.join(statuses.filter("status = 'loaded'"), "upload_id", "left_semi")
    )
    events = runs.valid.groupBy(*EVENT_KEY).agg(*exprs("min(upload_id) AS upload_id"))
    with cached(with_is_new(events, store, EVENTS).filter("is_new")) as new_events:
        record_counts = runs.checked.groupBy("upload_id").agg(
            *exprs("count(*) AS records", "count(reason) AS skipped")
        )
        new_event_counts = new_events.groupBy("upload_id").agg(
            *exprs("count(*) AS new_events")
        )
        ledger_entries = statuses.join(record_counts, "upload_id", "left").join(
            new_event_counts, "upload_id", "left"
        )
        ledger_entries = ledger_entries.fillna(0, ["records", "skipped", "new_events"])
        store.commit(
            add={EVENTS: new_events, QUARANTINE: runs.skipped, LEDGER: ledger_entries}
        )


def _classify_uploads(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify uploads as empty, duplicate or new by their SHA-256 digest, so that only new ones are parsed."""
    digests = materialize(
        uploads.selectExpr(
            "upload_id",
            "IF(octet_length(payload) > 0, sha2(payload, 256), NULL) AS sha256",
        )
    )
    all_digests = digests.selectExpr(
        "sha256", "upload_id", "bigint(NULL) AS loaded_id"
    ).unionByName(
        ledger.filter("status = 'loaded'").selectExpr(
            "sha256", "upload_id", "upload_id AS loaded_id"
        )
    )
    originals = all_digests.groupBy("sha256").agg(
        *exprs("coalesce(min(loaded_id), min(upload_id)) AS original")
    )
    # A heavily duplicated payload skews the join. Spark splits its partition only if the other side is materialized.
    return digests.join(materialize(originals), "sha256", "left").selectExpr(
        "upload_id",
        "CASE WHEN sha256 IS NULL THEN 'empty' WHEN original = upload_id THEN 'loaded' ELSE 'repeat' END AS status",
        "nullif(original, upload_id) AS repeat_of",
        "sha256",
    )
