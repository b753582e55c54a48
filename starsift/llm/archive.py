"""A content-addressed web archive that deduplicates payloads by SHA-256 and stores headers verbatim.

Headers and payloads are separate Parquet tables, so headers can be queried without scanning payloads. Records are
reconstructed with a join. Payloads are deduplicated map-side, so even one shared by a third of all pages is
shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import warc
from starsift.llm.columns import to_utf8_bytes, named
from starsift.llm.workspace import Workspace, write_parquet


class Archive:
    """A directory containing the ``headers`` and ``payloads`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    @classmethod
    def create(cls, records_df: DataFrame, path: str, key_col: str) -> Archive:
        """Write the ``key_col``, ``header`` and ``payload`` columns to a directory with no existing archive.

        The job fails if a payload does not match the SHA-1 in its header, or if a second, independent hash detects
        a SHA-256 collision. Null headers and payloads are stored as empty bytes. Records with null or duplicate
        keys are retained, and other columns are dropped. Empty input produces an empty archive.
        """
        archive = cls(records_df.sparkSession, path)
        df = records_df.select(
            named(key_col), to_utf8_bytes("header"), to_utf8_bytes("payload")
        ).toDF("key", "header", "payload")
        df = df.withColumns(
            {"sha256": F.sha2("payload", 256), "second_hash": F.xxhash64("payload")}
        )

        hashes_match = F.min("second_hash") == F.max("second_hash")
        payload = _value_or_raise(
            F.first("payload"), hashes_match, "different payloads have the SHA-256"
        )
        archive._write("payloads", df.groupBy("sha256").agg(payload.alias("payload")))

        header = F.col("header")
        declared_sha1 = F.regexp_substr(
            warc.field(header, warc.PAYLOAD_DIGEST_FIELD),
            F.lit("(?<=^sha1:)[A-Z2-7]{32}$"),
        )
        # Skip validation for revisit and truncated records: their digest covers bytes they do not contain.
        is_incomplete = (warc.field(header, "WARC-Type") == "revisit") | warc.field(
            header, "WARC-Truncated"
        ).isNotNull()
        is_valid = (
            F.coalesce(declared_sha1 == warc.sha1_base32(F.col("payload")), F.lit(True))
            | is_incomplete
        )
        sha256 = _value_or_raise(
            F.col("sha256"),
            is_valid,
            "a header contradicts the payload with the SHA-256",
        )
        payload_size = F.length("payload").cast("long").alias("payload_bytes")
        archive._write(
            "headers", df.select("key", "header", sha256.alias("sha256"), payload_size)
        )
        return archive

    def headers(self) -> DataFrame:
        """Return one row per record: ``key``, ``header``, ``sha256`` and ``payload_bytes``."""
        return self._spark.read.parquet(f"{self._path}/headers")

    def payloads(self) -> DataFrame:
        """Return one row per distinct payload: ``sha256`` and ``payload``."""
        return self._spark.read.parquet(f"{self._path}/payloads")

    def records(self) -> DataFrame:
        """Reconstruct ``key``, ``header`` and ``payload`` byte for byte. A missing or corrupt payload fails the job."""
        return self._with_payload(self.headers())

    def deduplicated_records(self, min_bytes: int = 0) -> DataFrame:
        """Return deduplicated records for export. Among responses sharing a payload of at least ``min_bytes``, the
        one with the smallest key is canonical and the rest become revisit records that reference it.

        Null keys sort last and ties are broken by header. The canonical record and its exact duplicates are unchanged.
        """
        sort_key = F.struct(F.col("key").isNull().alias("unnamed"), "key", "header")
        is_response = warc.field(F.col("header"), "WARC-Type").eqNullSafe("response")
        headers_df = self.headers().withColumn(
            "eligible", is_response & (F.col("payload_bytes") >= min_bytes)
        )
        agg_exprs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
        payload_stats_df = (
            headers_df.filter("eligible").groupBy("sha256").agg(*agg_exprs)
        )
        canonical_df = Workspace(self._spark, "revisits").store(
            payload_stats_df.filter("copies > 1").drop("copies")
        )

        joined_df = headers_df.join(canonical_df, "sha256", "left")
        is_revisit = F.col("eligible") & F.coalesce(
            sort_key != F.col("first"), F.lit(False)
        )
        revisit_header = warc.build_revisit_header(
            F.col("header"), F.col("first.header")
        )
        revisits_df = joined_df.filter(is_revisit).select(
            "key", revisit_header, F.lit(b"")
        )
        return self._with_payload(joined_df.filter(~is_revisit)).union(revisits_df)

    def _with_payload(self, headers_df: DataFrame) -> DataFrame:
        checksum_matches = F.sha2("payload", 256) == F.col("sha256")
        payload = _value_or_raise(
            F.col("payload"),
            checksum_matches,
            "the archive has no intact payload with the SHA-256",
        )
        return headers_df.join(self.payloads(), "sha256", "left").select(
            "key", "header", payload.alias("payload")
        )

    def _write(self, table_name: str, df: DataFrame) -> None:
        write_parquet(df, f"{self._path}/{table_name}")


def _value_or_raise(value: Column, condition: Column, error_message: str) -> Column:
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat(F.lit(f"{error_message} "), "sha256"))
    )
