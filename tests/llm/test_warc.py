import base64
import hashlib
import zlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PythonException

from pairfold.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from pairfold.llm.warc import read_warc, write_warc
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns, generate_text
from tests.support import to_multiset, connect_duckdb, frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    *(
        (i, f"https://example.org/{i}", generate_text(60, i) if i % 3 else "common")
        for i in range(90)
    ),
    (-5, None, None),
    (100, "", ""),
    (101, "https://example.org/ä b\r\nWARC-Type: resource", RECORD_LIKE_PAYLOAD),
    (102, "https://example.org/long", LONG_TEXT),
    *[(103, "https://example.org/b", "repeated")] * 2,
    (103, "https://example.org/a", "repeated"),
    (103, "https://example.org/c", "same id"),
    (None, "https://example.org/none", "common"),
]
SETTINGS = {"n_ranges": 4, "max_file_bytes": 6_000}


def base32_sha1(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_warc_records(file):
    """Yield the header fields and block of each gzip member, parsed independently of the library."""
    remaining = file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), body[:-4]
        remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc")
    write_warc(frame(spark, ROWS, PAGE_SCHEMA), str(path), **SETTINGS)
    return path


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, archive):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(
        ROWS, key=lambda row: (row[0] is None, row[0], row[1])
    ):
        payload = (html or "").encode()
        is_new = payload not in first_id_by_payload
        fields = (
            ("response", None, payload)
            if is_new
            else ("revisit", first_id_by_payload[payload], None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append((page_id, len(payload), base32_sha1(payload), *fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records_df = read_warc(spark, archive)
    assert to_multiset(records_df.select(*columns)) == to_multiset(expected)
    urls = dict(
        records_df.where("record_type = 'response'").select("payload", "url").collect()
    )
    assert urls[b""] is None and urls[b"repeated"] == "https://example.org/a"
    assert urls[RECORD_LIKE_PAYLOAD.encode()].endswith(
        "/ä%20b%0D%0AWARC-Type:%20resource"
    )


def test_warc_files_are_sorted_size_limited_and_valid(spark, archive):
    files, pages = sorted(archive.glob("*.warc.gz")), []
    for file in files:
        (warcinfo, _), *records = parse_warc_records(file)
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == (
            "warcinfo",
            file.name,
        )
        assert file.stat().st_size <= SETTINGS["max_file_bytes"] or len(records) == 1
        pages += records
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in pages}
    assert len(headers_by_id) == len(ROWS) and len(files) > 8
    for fields, block in pages:
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{base32_sha1(block)}"
        original = headers_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
    page_ids = [int(fields["Pairfold-Page-ID"]) for fields, _ in pages[:-1]]
    assert page_ids == sorted(page_ids)
    manifest_df = spark.read.parquet(str(archive / "_manifest")).select(
        "file", "sha256"
    )
    assert to_multiset(manifest_df) == to_multiset(
        (f.name, hashlib.sha256(f.read_bytes()).hexdigest()) for f in files
    )
    assert not list(archive.glob(".*.open"))


def test_output_is_independent_of_row_order_partitioning_and_extra_columns(
    spark, archive, tmp_path
):
    pages_df = add_conflicting_columns(
        frame(spark, ROWS[::-1], PAGE_SCHEMA), "payload", "size"
    ).repartition(5)
    write_warc(pages_df, str(tmp_path), **SETTINGS)

    def read_archive_bytes(folder):
        return {file.name: file.read_bytes() for file in folder.glob("*.warc.gz")}

    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)


def test_small_payloads_skip_deduplication_and_dates_are_utc(spark, tmp_path):
    pages_df = frame(
        spark, [(i, None, "tiny" if i < 2 else "larger") for i in range(4)], PAGE_SCHEMA
    )
    local_time = datetime(2024, 5, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    write_warc(pages_df, str(tmp_path), local_time, min_revisit_bytes=6, n_ranges=1)
    assert to_multiset(
        read_warc(spark, tmp_path).select("page_id", "refers_to")
    ) == to_multiset([(0, None), (1, None), (2, None), (3, 2)])
    (file,) = tmp_path.glob("*.warc.gz")
    assert {fields["WARC-Date"] for fields, _ in parse_warc_records(file)} == {
        "2024-05-01T10:00:00Z"
    }

    # Simulate an orphaned file, then a truncated one.
    (tmp_path / "shard-9999999-000000.warc.gz").write_bytes(b"left by a lost executor")
    assert read_warc(spark, tmp_path).count() == 4
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, tmp_path).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(frame(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, tmp_path).isEmpty()


def test_archived_pages_matches_reference_sql(spark, small_data):
    actual = archived_pages(spark, small_data)
    expected = connect_duckdb(small_data).sql(ARCHIVED_PAGES_SQL)
    assert actual.columns == expected.columns and to_multiset(actual) == to_multiset(
        expected.fetchall()
    )
