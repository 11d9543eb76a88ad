"""Main batch job: process event files into a sessions CSV, a skipped-records CSV and five counters."""

import logging
from itertools import permutations

from pyspark.sql import SparkSession

from eventsieve.jobs.run import Run, process_files
from eventsieve.session import run_concurrently
from eventsieve.sources.csv import write_csv
from eventsieve.sources.filesystem import qualify_path

log = logging.getLogger(__name__)


def clean_and_summarize(
    spark: SparkSession,
    input_path: str,
    sessions_path: str,
    skipped_path: str,
    layout: str = "objects",
    single_file: bool = False,
) -> dict[str, int]:
    """Process the files at ``input_path``, overwrite both CSV directories and return the run's counters."""
    _require_disjoint_paths(spark, input_path, sessions_path, skipped_path)
    run = process_files(spark, input_path, layout)

    def write_sessions_and_get_stats() -> dict[str, int]:
        write_csv(run.sessions, sessions_path, "user_id", single_file)
        return run.stats.first().asDict()

    counters, _ = run_concurrently(
        spark,
        write_sessions_and_get_stats,
        lambda: write_skipped_csv(run, skipped_path, single_file),
    )
    log.info("Processed %s: %s", input_path, counters)
    return counters


def write_skipped_csv(run: Run, path: str, single_file: bool = False) -> None:
    """Overwrite the audit CSV at ``path`` with the run's skipped records, in input order."""
    write_csv(run.skipped, path, "event", single_file)


def _require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths overlap.

    An output inside the input would be read by the next run, and an output containing the input would overwrite it.
    """
    for parent, child in permutations(
        [qualify_path(spark, path).rstrip("/") + "/" for path in paths], 2
    ):
        if child.startswith(parent):
            raise ValueError(
                f"The input and the outputs must lie apart, but {child} is within {parent}"
            )
