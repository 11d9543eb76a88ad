"""Report the events that can be recovered from malformed data in the line and upload feeds."""

from pyspark.sql import DataFrame

from eventsieve.functions.splitting import decode_utf8
from eventsieve.operators.records import line_records, extract_upload_records
from eventsieve.operators.salvage import (
    select_malformed_records,
    extract_unparsed_text,
    salvage_events,
)
from eventsieve.operators.validation import (
    validate_records,
    valid_events,
    clear_valid_record_text,
)
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import materialize

_FROM_LINE = ("'lines' AS route", "line_id AS source_id")
_FROM_UPLOAD = ("'uploads' AS route", "upload_id AS source_id")


def salvage_feeds(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per event recovered from a skipped record or from text outside any record.

    ``route``, ``source_id``, ``record_no`` (0 between records) and ``piece_no`` give the source location,
    and ``damage`` gives the type of corruption. ``is_new`` is false if a valid record contains the same event.
    """
    records = (
        line_records(lines)
        .selectExpr(*_FROM_LINE, "record_no", "raw")
        .unionByName(
            extract_upload_records(uploads).selectExpr(
                *_FROM_UPLOAD, "record_no", "raw"
            )
        )
    )
    validated = materialize(clear_valid_record_text(validate_records(records)))
    unparsed = extract_unparsed_text(lines, "line_text", *_FROM_LINE).unionByName(
        extract_unparsed_text(uploads, decode_utf8("payload"), *_FROM_UPLOAD)
    )
    malformed = select_malformed_records(
        validated, "route", "source_id", "record_no"
    ).unionByName(unparsed.selectExpr("*", "0L AS record_no"))
    known_events = materialize(valid_events(validated).distinct()).selectExpr(
        "*", "true AS known"
    )
    return (
        salvage_events(malformed)
        .join(known_events, list(EVENT_KEY), "left")
        .selectExpr(
            "route",
            "source_id",
            "record_no",
            "piece_no",
            "damage",
            *EVENT_KEY,
            "known IS NULL AS is_new"
        )
    )
