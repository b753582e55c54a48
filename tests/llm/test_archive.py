"""Tests for WARC I/O and the archive. The pages and records defined here, including corrupt ones, are synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift.definitions import SqlDefinitions
from starsift.llm import queries, warc
from starsift.llm.archive import Archive
from starsift.sources.frames import create_local_dataframe, table_path
from tests.compare import (
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    records,
    fetch_records,
)
from tests.llm.corpus import with_extra_columns
from tests.rows import NOON

PAGES = [
    (5, "https://example.org/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (3, None, "<p>é</p>"),
    (9, "https://example.org/ü%s", "<p>é</p>"),
    (2, "", None),
    (4, "https://example.org/", ""),
    (6, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Odd:  caf\xe9 \r\ncontent-length:4\r\n\r\n\xff\0\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nContent-Type: application/http\r\nContent-Length: 18\r\n\r\n"
    b"GET / HTTP/1.1\r\n\r\n\r\n\r\n"
)


def pages(spark, rows):
    return with_extra_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string"),
        "payload",
        "header",
        "digest",
    )


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        fetch_records(
            connect_duckdb(sample_dir), SqlDefinitions().sql("archived_pages")
        ),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *PAGES,
            *PAGES[:2],
            (7, "x", "long " * 4_000_000),
            *((page_id, "x", "hot") for page_id in range(10, 200)),
        ],
    ],
    ids=len,
)
def test_query_matches_reference_sql_on_edge_case_pages(spark, tmp_path, rows):
    connection = connect_duckdb(tmp_path)
    pages(spark, rows).write.parquet(table_path(tmp_path, "pages"))
    connection.execute(
        f"CREATE VIEW pages AS SELECT page_id, html FROM '{table_path(tmp_path, 'pages')}/*.parquet'"
    )
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        fetch_records(connection, SqlDefinitions().sql("archived_pages")),
    )


def test_deduplicates_payloads_and_round_trips_records_exactly(spark, tmp_path):
    original_df = warc.build_response_records(
        pages(spark, [*PAGES, PAGES[0], (None, None, None)]), NOON
    )
    archive = Archive.create(original_df, tmp_path / "archive", "page_id")
    assert archive.payloads().count() == 3
    assert_same_rows(archive.records(), original_df.withColumnRenamed("page_id", "key"))

    warc.write_warc(archive.records(), str(tmp_path / "files"))
    gzip_members = []
    for file in (tmp_path / "files").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sorted(gzip_members) == sorted(
        row["header"] + row["payload"] + b"\r\n\r\n" for row in records(original_df)
    )


def test_small_payloads_remain_responses_and_revisits_reference_original_record(
    spark, tmp_path
):
    archive = Archive.create(
        warc.build_response_records(
            pages(spark, [*PAGES, (None, "x", "<p>é</p>")]), NOON
        ),
        tmp_path,
        "page_id",
    )
    header_fields = {
        "type": "warc-type",
        "id": "WARC-Record-ID",
        "refers": "WARC-Refers-To",
        "uri": "WARC-Target-URI",
    }
    actual = index_by_key(
        archive.deduplicated_records(1).withColumns(
            {
                alias: warc.field(F.col("header"), field_name)
                for alias, field_name in header_fields.items()
            }
        ),
        "key",
    )
    assert {
        key: row["refers"] for key, row in actual.items() if row["type"] == "revisit"
    } == dict.fromkeys([5, 9, None], actual[3]["id"])
    assert (actual[9]["uri"], actual[9]["payload"], actual[3]["uri"]) == (
        PAGES[2][1],
        b"",
        "about:blank",
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_third_party_warc_files_round_trip_unchanged(spark, tmp_path, pack):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(pack(THIRD_PARTY_WARC))
    archive = Archive.create(
        warc.read_warc(spark, str(tmp_path / "in")), tmp_path / "archive", "position"
    )
    warc.write_warc(
        archive.deduplicated_records().coalesce(1).sortWithinPartitions("key"),
        str(tmp_path / "out"),
    )
    (output_file,) = Path(tmp_path / "out").glob("part-*.warc.gz")
    assert gzip.decompress(output_file.read_bytes()) == THIRD_PARTY_WARC


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-9], THIRD_PARTY_WARC[:20], b"<html>"]
)
def test_rejects_malformed_warc_file(content):
    with pytest.raises(ValueError):
        list(warc.parse_records(content))


def test_detects_corrupt_payloads_on_write_and_read(spark, tmp_path, monkeypatch):
    original_df = warc.build_response_records(pages(spark, PAGES), NOON)
    with pytest.raises(Exception, match="contradicts"):
        Archive.create(
            original_df.withColumn("payload", F.lit(b"altered")),
            tmp_path / "refused",
            "page_id",
        )
    archive = Archive.create(original_df, tmp_path / "archive", "page_id")
    payloads_df = archive.payloads()
    for corrupt_df in (
        payloads_df.withColumn("payload", F.lit(b"altered")),
        payloads_df.filter("length(payload) > 0"),
    ):
        monkeypatch.setattr(
            archive, "payloads", lambda corrupt_df=corrupt_df: corrupt_df
        )
        with pytest.raises(Exception, match="no intact payload"):
            archive.records().collect()
