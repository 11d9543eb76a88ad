"""Clean raw JSON event feeds on Spark, and analyse the users, visits and trends in them."""

from eventsieve.jobs.csv_export import clean_and_summarize
from eventsieve.jobs.run import (
    Run,
    process_each_upload,
    process_files,
    process_lines,
    process_uploads,
)
from eventsieve.session import build_session
from eventsieve.sources.store import Store, Table

__all__ = [
    "Run",
    "Store",
    "Table",
    "build_session",
    "clean_and_summarize",
    "process_each_upload",
    "process_files",
    "process_lines",
    "process_uploads",
]
