"""Read and write CSV compatible with spreadsheets and pandas: header row, doubled quotes, no whitespace trimming."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.sources.filesystem import contains_only

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, order_by: str, single_file: bool = False
) -> None:
    """Overwrite the directory ``path`` with ``df``, sorted across part files in file name order.

    Nulls and empty strings are both written as empty fields. ``single_file`` writes one part file from
    a single task, so it is only suitable for results small enough to download.
    """
    if not contains_only(
        df.sparkSession, path, "{part-*.csv,_SUCCESS,_temporary,.*.crc}"
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier CSV output, so it is not replaced"
        )
    sorted_df = (
        df.repartition(1).sortWithinPartitions(order_by)
        if single_file
        else df.orderBy(order_by)
    )
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``. Values may span multiple lines, and empty fields are read as null."""
    # With the default charToEscapeQuoteEscaping, the parser would drop NUL characters.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**options).csv(path)
