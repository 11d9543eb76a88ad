"""Run the cleaning pipeline on raw input to produce events, skipped records, sessions and counters."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.counters import (
    count_skip_reasons,
    count_records_per_event,
    count_records_per_user,
    aggregate_counters,
)
from eventsieve.operators.dedup import deduplicate_events
from eventsieve.operators.numbering import with_event_index, with_position
from eventsieve.operators.records import line_records, extract_upload_records
from eventsieve.operators.sessions import SESSION_COLUMNS
from eventsieve.operators.validation import (
    validate_records,
    skipped_records,
    valid_events,
    clear_valid_record_text,
)
from eventsieve.session import default_settings
from eventsieve.sources.files import FILE_BLOCK, read_json_lines, read_json_objects
from eventsieve.sources.scratch import checkpoint, materialize
from eventsieve.sources.tables import ensure_min_parallelism

LAYOUTS = {"objects": read_json_objects, "lines": read_json_lines}


class Run:
    """The results of a pipeline run, as lazy DataFrames over records that were validated and materialized once.

    ``add_index`` adds ``event_index`` to the records. It needs a sort or a join, so it only runs for results that
    expose the index. With ``by``, each group is treated as a separate run and every result includes those columns.
    """

    def __init__(
        self,
        checked: DataFrame,
        add_index: Callable[[DataFrame], DataFrame],
        by: tuple[str, ...] = (),
    ):
        self.checked = checked
        self.by = by
        self._number = add_index
        self._stored_tallies: DataFrame | None = None

    def deduplicate_once(self) -> None:
        """Materialize the deduplicated events so that events, sessions and counters all reuse the result."""
        first_index_expr = "min(event_index) AS event_index"
        self._stored_tallies = materialize(
            count_records_per_event(self.numbered, *self.by, also=[first_index_expr])
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """The validated records with ``event_index`` added."""
        return self._number(self.checked)

    @property
    def valid(self) -> DataFrame:
        """All valid records as typed events, including duplicates."""
        return valid_events(self.numbered, *self.by, "event_index")

    @property
    def events(self) -> DataFrame:
        """The deduplicated events, each with the index of its first record."""
        if self._stored_tallies is None:
            return deduplicate_events(self.valid, within=self.by)
        return self._stored_tallies.filter("user_id IS NOT NULL").drop("records")

    @property
    def skipped(self) -> DataFrame:
        """The records that failed validation, with their index, skip reason and evidence."""
        return skipped_records(self.numbered, *self.by, "event_index AS event")

    @property
    def reason_counts(self) -> DataFrame:
        """The number of skipped records per reason."""
        return count_skip_reasons(self.checked, *self.by)

    @property
    def sessions(self) -> DataFrame:
        """Each user's first and last event time and distinct event count."""
        return self._user_tallies.filter("user_id IS NOT NULL").selectExpr(
            *self.by, *SESSION_COLUMNS
        )

    @property
    def stats(self) -> DataFrame:
        """The five summary counters for the run."""
        return aggregate_counters(self._user_tallies, *self.by)

    @cached_property
    def _user_tallies(self) -> DataFrame:
        events = (
            count_records_per_event(self.checked, *self.by)
            if self._stored_tallies is None
            else self._stored_tallies
        )
        return checkpoint(count_records_per_user(events, *self.by))


def process_files(spark: SparkSession, path: str, layout: str = "objects") -> Run:
    """Run the pipeline on a file, directory or glob. Records are indexed across files in path order.

    ``objects`` accepts JSON files of any layout. ``lines`` reads JSON Lines, where corruption affects only its line.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {sorted(LAYOUTS)}, not {layout!r}")
    # Event files are often tiny, and the default open cost would pack at most 32 of them into a task.
    with default_settings(spark, {"spark.sql.files.openCostInBytes": "256k"}):
        return Run(
            _validate_and_materialize(LAYOUTS[layout](spark, path)),
            partial(with_event_index, source=FILE_BLOCK),
        )


def process_uploads(uploads: DataFrame) -> Run:
    """Process all payloads as a single run, in ``upload_id`` order."""
    return Run(
        _validate_and_materialize(extract_upload_records(uploads)),
        partial(with_event_index, source=["upload_id"]),
    )


def process_each_upload(uploads: DataFrame) -> Run:
    """Process each payload as a separate run, all computed together. Records are indexed within their upload."""
    validated = _validate_and_materialize(extract_upload_records(uploads))
    return Run(
        validated,
        lambda records: records.selectExpr("*", "record_no AS event_index"),
        by=("upload_id",),
    )


def process_lines(lines: DataFrame) -> Run:
    """Run the pipeline on a table of lines, in ``line_id`` order."""
    validated = _validate_and_materialize(
        line_records(ensure_min_parallelism(lines.select("line_id", "line_text")))
    )
    return Run(
        validated,
        partial(with_position, order=["line_id", "record_no"], name="event_index"),
    )


def _validate_and_materialize(records: DataFrame) -> DataFrame:
    return materialize(clear_valid_record_text(validate_records(records)))
