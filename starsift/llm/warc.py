"""Build, read and write WARC 1.1 records as rows with ``header`` and ``payload`` columns.

The header contains all bytes before the payload: the WARC fields and, for HTTP messages, the HTTP start line and
headers. A serialized record consists of the header, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.columns import to_utf8_bytes, let, named
from starsift.llm.tasks import BATCH_BYTES, Batches, map_batches, with_computed_column
from starsift.llm.workspace import freeing_shuffles
from starsift.sources.files import HadoopPath

PAGE_FIELD = "Page-ID"
PAYLOAD_DIGEST_FIELD = "WARC-Payload-Digest"

_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def build_response_records(
    pages: DataFrame,
    captured_at: datetime,
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one response record per page, with columns ``key``, ``header`` and ``payload``.

    The key is also written to the header. Null HTML becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Spaces in URLs are escaped and control characters are removed. Duplicate rows produce
    duplicate records, and all other columns are dropped.
    """
    encoded_key = F.coalesce(F.url_encode(named(key).cast("string")), F.lit(""))
    uri = F.regexp_replace(named(url_col).cast("string"), r"[\p{Cc}\p{Zl}\p{Zp}]", "")
    uri = F.coalesce(
        F.nullif(F.replace(uri, F.lit(" "), F.lit("%20")), F.lit("")),
        F.lit("about:blank"),
    )
    df = pages.select(named(key), encoded_key, uri, to_utf8_bytes(html_col)).toDF(
        "key", "name", "address", "payload"
    )
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    df = df.withColumns(
        {
            "digest": sha1_base32(F.col("payload")),
            "http": F.format_string(http_template, F.length("payload")),
        }
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Use a deterministic, name-based UUID so that a retried task writes the same record.
    record_hash = F.md5(F.concat_ws(" ", "name", "address", "digest", F.lit(date)))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header_template = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: %s\r\n{PAYLOAD_DIGEST_FIELD}: sha1:%s\r\n{PAGE_FIELD}: %s\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n%s"
    )
    content_length = F.length("http") + F.length("payload")
    header = F.format_string(
        header_template, uuid, "address", "digest", "name", content_length, "http"
    )
    return df.select("key", header.cast("binary"), "payload").toDF(
        key, "header", "payload"
    )


def field(header: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r\n)*?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.rtrim(F.regexp_extract(header.cast("string"), pattern, 1)), F.lit("")
    )


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in the format used by WARC files: 32 uppercase Base32 characters."""

    def hex_to_base32(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    return F.translate(let(F.sha1(content), hex_to_base32), _SPARK_BASE32, _RFC_BASE32)


def build_revisit_header(header: Column, original_header: Column) -> Column:
    """Convert a response header into a complete revisit record that refers to the original record's payload."""
    # ISO-8859-1 maps each byte to one character, so the retained fields are preserved byte for byte.
    text = F.decode(header, "ISO-8859-1")
    warc_fields = F.substring_index(text, "\r\n\r\n", 1)
    http_headers = F.substr(text, F.length(warc_fields) + 5)
    retained = F.regexp_replace(
        warc_fields,
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*",
        "",
    )
    revisit_fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": field(original_header, "WARC-Target-URI"),
        "WARC-Refers-To-Date": field(original_header, "WARC-Date"),
        "Content-Length": F.length(http_headers).cast("string"),
    }
    lines = F.concat_ws(
        "",
        *(
            F.concat(F.lit(f"\r\n{name}: "), value)
            for name, value in revisit_fields.items()
        ),
    )
    return F.concat(
        F.encode(retained, "ISO-8859-1"),
        lines.cast("binary"),
        F.lit(b"\r\n\r\n"),
        F.encode(http_headers, "ISO-8859-1"),
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, as one ``.warc.gz`` file per partition with one gzip member per record.

    Uses Spark's text writer, which supports any Spark file system and commits each task once. That writer requires
    a line separator. A gzip member with under 16 MiB of input ends in a zero byte, so that byte is the separator.
    """

    def compress(contents: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_members(content.as_py())[:-1] for content in contents), pa.binary()
        )

    record_bytes = F.concat(
        to_utf8_bytes("header"), to_utf8_bytes("payload"), F.lit(_RECORD_END)
    )
    compressed_df = with_computed_column(
        records, record_bytes, compress, "gzip binary", []
    )
    with freeing_shuffles(records.sparkSession):
        compressed_df.select(F.col("gzip").cast("string")).write.text(
            output_dir, compression="none", lineSep="\0"
        )
    _OutputDirectory(records.sparkSession, output_dir).name_as_warc()


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files as ``file``, ``position``, ``header`` and ``payload`` columns.

    Each task holds one compressed file in memory at a time. A corrupt file fails the job with an error naming it.
    """
    files_df = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return map_batches(
        files_df,
        _parse_files,
        "file string, position bigint, header binary, payload binary",
    )


def parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in a WARC file."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version")
        lines = [header]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record is cut off")
        head, sep, payload = (
            block.partition(b"\r\n\r\n")
            if _HTTP_CONTENT_TYPE.search(header)
            else (b"", b"", block)
        )
        yield header + head + sep, payload


def _parse_files(batches: Batches) -> Batches:
    schema = pa.schema(
        {
            "file": pa.string(),
            "position": pa.int64(),
            "header": pa.binary(),
            "payload": pa.binary(),
        }
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for position, (header, payload) in enumerate(
                    parse_records(content.as_py())
                ):
                    rows.append((path, position, header, payload))
                    if (
                        buffered_bytes := buffered_bytes + len(header) + len(payload)
                    ) >= BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def _gzip_members(record: bytes) -> bytes:
    parts = (
        record[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(part, 1, wbits=31) for part in parts)


class _OutputDirectory(HadoopPath):
    def name_as_warc(self) -> None:
        for name in self.names():
            if name.endswith(".txt"):
                target = name.removesuffix(".txt") + ".warc.gz"
                self._fs.rename(
                    self._to_path(self._path, name), self._to_path(self._path, target)
                )
