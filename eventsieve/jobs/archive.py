"""Archive raw uploads for audit, download and replay."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.splitting import decode_utf8
from eventsieve.sources.store import Store, Table

ARCHIVE = Table(
    "archive",
    f"{schema.UPLOADS}, byte_count BIGINT, sha256 STRING, original_text STRING, valid_utf8 BOOLEAN",
)


def archive_uploads(store: Store, uploads: DataFrame) -> None:
    """Append uploads that are not yet archived, with their payload, checksum and decoded text."""
    new_uploads_df = uploads.join(
        store.read(ARCHIVE).select("upload_id"), "upload_id", "left_anti"
    )
    enriched_df = new_uploads_df.selectExpr(
        "*",
        "bigint(octet_length(payload)) AS byte_count",
        "sha2(payload, 256) AS sha256",
        f"{decode_utf8('payload')} AS original_text",
        "is_valid_utf8(string(payload)) AS valid_utf8",
    )
    store.commit(add={ARCHIVE: enriched_df})


def restore_uploads(store: Store) -> DataFrame:
    """Return the archived uploads as job input. Reading a payload fails if its checksum does not match."""
    checksum_error = (
        "raise_error('The archived payload of upload ' || upload_id || ' is damaged')"
    )
    verified_payload = (
        f"IF(sha2(payload, 256) <=> sha256, payload, {checksum_error}) AS payload"
    )
    return store.read(ARCHIVE).selectExpr(
        "upload_id", "file_name", "uploaded_at", verified_payload
    )
