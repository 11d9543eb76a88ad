"""Error reports for data producers, giving the validation error, line and column of each skipped record."""

from pyspark.sql import DataFrame

from eventsieve.functions.splitting import decode_utf8
from eventsieve.functions.sql import exprs
from eventsieve.operators.diagnosis import diagnose
from eventsieve.operators.numbering import with_event_index
from eventsieve.operators.records import (
    repartition_records,
    extract_records_with_positions,
)
from eventsieve.operators.validation import validate_records, clear_valid_record_text
from eventsieve.sources.files import read_whole_files
from eventsieve.sources.scratch import materialize
from eventsieve.sources.store import Store, Table

_FAULT_SCHEMA = (
    "record_no BIGINT, event BIGINT, reason STRING, diagnosis STRING, position BIGINT,"
    " file_line BIGINT, file_column BIGINT, expected STRING, found STRING"
)
UPLOAD_FAULTS = Table("upload_faults", f"upload_id BIGINT, {_FAULT_SCHEMA}")
FILE_FAULTS = Table("file_faults", f"file_path STRING, {_FAULT_SCHEMA}")
DIAGNOSIS_COUNTS = Table("diagnosis_counts", "diagnosis STRING, records BIGINT")


def report_upload_faults(store: Store, uploads: DataFrame) -> None:
    """Overwrite the error report and diagnosis counts for the skipped records in the uploads."""
    _write_fault_report(
        store,
        UPLOAD_FAULTS,
        uploads.selectExpr("upload_id", f"{decode_utf8('payload')} AS text"),
    )


def report_file_faults(store: Store, path: str) -> None:
    """Overwrite the error report and diagnosis counts for the skipped records in a file, directory or glob."""
    files_df = read_whole_files(store.spark, path)
    _write_fault_report(
        store,
        FILE_FAULTS,
        files_df.selectExpr("file_path", f"{decode_utf8('content')} AS text"),
    )


def _write_fault_report(store: Store, table: Table, text_df: DataFrame) -> None:
    """Diagnose the skipped records and overwrite ``table`` and ``DIAGNOSIS_COUNTS``.

    Line and column numbers are 1-based. Only a line feed ends a line, and each code point counts as one column.
    """
    source_col = table.columns[0]
    records_df = repartition_records(
        extract_records_with_positions(text_df, source_col), source_col
    )
    numbered_df = with_event_index(
        materialize(clear_valid_record_text(validate_records(records_df))), [source_col]
    )
    diagnosed_df = diagnose(
        numbered_df,
        source_col,
        "record_no",
        "event_index",
        "first_line",
        "first_column",
        "raw AS text",
    )
    lines_expr = r"split(left(text, int(position) - 1), '\n') AS lines"
    faults_df = materialize(
        diagnosed_df.selectExpr("* EXCEPT (text)", lines_expr).selectExpr(
            "* EXCEPT (lines)",
            "event_index AS event",
            "first_line + size(lines) - 1 AS file_line",
            "IF(size(lines) = 1, first_column, 1) + length(element_at(lines, -1)) AS file_column",
        )
    )
    counts_df = faults_df.groupBy("diagnosis").agg(*exprs("count(*) AS records"))
    store.commit(
        replace={table: faults_df.orderBy("event"), DIAGNOSIS_COUNTS: counts_df}
    )
