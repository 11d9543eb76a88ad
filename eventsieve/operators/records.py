"""Split lines and payloads into one row per JSON record."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from eventsieve.functions.splitting import decode_utf8, split_records
from eventsieve.functions.sql import exprs
from eventsieve.operators.numbering import totals_before
from eventsieve.sources.scratch import materialize

# A payload's records are repartitioned in chunks of this size.
RECORDS_PER_CHUNK = 1024


def split_into_records(df: DataFrame, column: str) -> DataFrame:
    """Explode the text ``column`` into records, each with a 1-based ``record_no`` and its exact text as ``raw``."""
    exploded = df.selectExpr(
        f"* EXCEPT ({column})", f"posexplode({split_records(column)}) AS (place, raw)"
    )
    return exploded.selectExpr(
        "* EXCEPT (place, raw)", "place + 1L AS record_no", "raw"
    )


def line_records(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into records. An unterminated record stops at the end of its line."""
    return split_into_records(lines, "line_text")


def extract_upload_records(uploads: DataFrame) -> DataFrame:
    """Return ``upload_id``, ``record_no`` and ``raw`` for each record in ``payload``, regardless of layout."""
    return extract_payload_records(uploads, "upload_id", "payload")


def extract_indexed_upload_records(uploads: DataFrame) -> DataFrame:
    """Extract records like ``extract_upload_records``, adding a global 1-based ``event_index`` in upload order.

    Only the per-upload record counts are sorted. Payloads are joined to their offsets before splitting,
    so individual records are never shuffled or materialized.
    """
    decoded = uploads.where("payload IS NOT NULL").selectExpr(
        "upload_id", f"{decode_utf8('payload')} AS text"
    )
    record_counts = materialize(
        decoded.selectExpr("upload_id", f"size({split_records('text')}) AS size")
    )
    with_offsets = decoded.join(
        totals_before(record_counts, ["upload_id"], "size").drop("size"), "upload_id"
    )
    return split_into_records(with_offsets, "text").selectExpr(
        "upload_id", "record_no", "total_before + record_no AS event_index", "raw"
    )


def extract_payload_records(
    payloads: DataFrame, source: str, content_col: str
) -> DataFrame:
    """Split the binary ``content_col`` into (``source``, ``record_no``, ``raw``) rows, repartitioned for validation."""
    return repartition_records(
        split_into_records(
            payloads.selectExpr(source, f"{decode_utf8(content_col)} AS text"), "text"
        ),
        source,
    )


def extract_records_with_positions(df: DataFrame, source: str) -> DataFrame:
    """Return ``source``, ``record_no``, ``raw``, ``first_line`` and ``first_column`` for each record in ``text``."""
    records_type = pa.list_(
        pa.struct(
            {"raw": pa.string(), "first_line": pa.int64(), "first_column": pa.int64()}
        )
    )

    def iter_positions(text: str, records: list[str]) -> Iterator[tuple[str, int, int]]:
        line = 1
        line_start = 0
        prev_start = 0
        prev_end = 0
        for raw in records:
            start = text.index("{", prev_end)
            line = line + text.count("\n", prev_start, start)
            line_start = text.rfind("\n", prev_start, start) + 1 or line_start
            yield raw, line, start - line_start + 1
            prev_start, prev_end = start, start + len(raw)

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["records"], strict=True)
            positions = (
                list(iter_positions(text.as_py(), records.as_py() or []))
                for text, records in pairs
            )
            yield batch.select([source]).append_column(
                "records", pa.array(positions, records_type)
            )

    output_schema = df.select(
        source, F.lit(None).cast(from_arrow_type(records_type)).alias("records")
    ).schema
    with_positions = df.selectExpr(
        source, "text", f"{split_records('text')} AS records"
    ).mapInArrow(add_positions, output_schema)
    return with_positions.selectExpr(source, "posexplode(records)").selectExpr(
        source, "pos + 1L AS record_no", "col.*"
    )


def repartition_records(records: DataFrame, source: str) -> DataFrame:
    """Rebalance records before the expensive validation step, as payload sizes vary by orders of magnitude."""
    partition_keys = exprs(source, f"record_no div {RECORDS_PER_CHUNK}")
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # AQE coalesces partitions by size. With at most one partition per core, that only leaves cores idle.
    if int(spark.conf.get("spark.sql.shuffle.partitions")) <= cores:
        return records.repartition(cores, *partition_keys)
    return records.repartition(*partition_keys)
