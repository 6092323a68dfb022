"""Test WARC archives with round trips, a standard Zstandard decoder and reference SQL."""

import base64
import hashlib
import io
from collections import Counter

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from wardledger.definitions import load_sql_definition
from wardledger.llm.jobs import archive_pages, read_corpus_table
from wardledger.llm.seekable import SeekableReader, SeekableWriter
from wardledger.llm.warc import read_index, read_pages, read_records, write_archive
from wardledger.llm.warc_records import Page, format_record, parse_record

# Page ID, URL, HTML, expected record type and, for revisits, the original page's ID.
PAGES = [
    (3, "http://a.example/", "<p>same</p>", "revisit", -2),
    (-2, "http://b.example/é", "<p>same</p>", "response", None),
    (None, None, "<p>same</p>", "revisit", -2),
    (4, "", None, "response", None),
    (5, "http://c.example/", "", "revisit", 4),
    (6, "http://d.example/", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00", "response", None),
    (6, "http://d.example/", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00", "response", None),
    (None, "http://e.example/", "without an id", "response", None),
    (7, "http://f.example/", "long " * 600_000, "response", None),
    *[
        (n, f"http://g.example/{n}", prose(n, 100), "response", None)
        for n in range(10, 200)
    ],
    *[
        (n, "http://h.example/", prose(10, 100), "revisit", 10)
        for n in range(200, 4000)
    ],
]


def build_pages_df(spark, rows):
    return spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    write_archive(
        with_conflicting_columns(build_pages_df(spark, PAGES).coalesce(2)),
        str(path),
        None,
        4000,
        150_000,
    )
    return path


def test_round_trip_preserves_every_page(spark, archive):
    def build_expected_record(page_id, url, html, record_type, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            record_type,
            page_id,
            url,
            len(payload),
            digest,
            original_id,
            None if original_id else payload,
        )

    records = read_records(spark, str(archive)).collect()
    assert Counter((*row[1:7], row.payload) for row in records) == Counter(
        build_expected_record(*p) for p in PAGES
    )
    responses = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert all(responses.get(row.refers_to_record) == row.refers_to for row in records)


def test_revisits_resolve_html_even_when_response_is_not_requested(spark, archive):
    expected = Counter((page_id, url, html or "") for page_id, url, html, *_ in PAGES)
    assert Counter(map(tuple, read_pages(spark, str(archive)).collect())) == expected
    page_ids_df = spark.createDataFrame([(3,)], "page_id long")
    assert read_pages(spark, str(archive), page_ids_df).collect() == [PAGES[0][:3]]


def test_bundles_are_standard_zstd_and_fully_indexed(spark, archive):
    entries = read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    bundles = list((archive / "bundles").glob("*.warc.zst"))
    assert len(bundles) > 2
    for bundle in bundles:
        decoder = zstandard.ZstdDecompressor()
        content = io.BytesIO(
            decoder.stream_reader(bundle.read_bytes(), read_across_frames=True).read()
        )
        for entry in (entry for entry in entries if entry.bundle == bundle.name):
            assert parse_record(content.read(entry.length)).record_id == entry.record_id
        assert content.read() == b""


def test_lookup_reads_only_the_required_frame(spark, tmp_path):
    write_archive(
        build_pages_df(spark, PAGES[9:40]).coalesce(1), str(tmp_path), frame_bytes=2000
    )
    (bundle,) = (tmp_path / "bundles").glob("*.warc.zst")
    # Corrupt the first frame and simulate a partial file left by a failed task.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    (tmp_path / "bundles" / "leftover.warc.zst").write_bytes(b"half a file")
    page_ids_df = spark.createDataFrame([(30,), (30,), (None,)], "page_id long")
    assert [
        row.payload for row in read_records(spark, str(tmp_path), page_ids_df).collect()
    ] == [prose(30, 100).encode()]
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_seek_table_has_standard_layout():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=5)
    assert [writer.add(record) for record in (b"abc", b"defg", b"h")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    writer.finish()
    assert stream.getvalue()[-41:-33] == bytes.fromhex("5e2a4d18 21000000")
    assert stream.getvalue()[-9:] == bytes.fromhex("02000000 80 b1ea928f")
    reader = SeekableReader(stream)
    assert [reader.frame(index) for index in range(len(reader))] == [b"abcdefg", b"h"]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_prevents_url_header_injection_and_detects_payload_corruption():
    _, record = format_record(
        Page(1, "a\r\nWARC-Type: x"), b"body", "2024-01-01T00:00:00Z", None
    )
    assert parse_record(record)[1:4] == ("response", 1, "a%0D%0AWARC-Type:%20x")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"body", b"lady"))


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_archive(build_pages_df(spark, []), str(tmp_path))
    assert read_records(spark, str(tmp_path)).collect() == []
    assert read_pages(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(build_pages_df(spark, PAGES[:1]), str(tmp_path))


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    pages_df.union(build_pages_df(spark, PAGES[:8])).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(load_sql_definition("archive_pages")).fetchall()
    assert_rows_equal(archive_pages(spark, str(tmp_path)), expected)
