"""Tests for archive round trips, range reads of third-party ZIP files and corruption errors. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from staywise.llm import jobs, jobs_sql, warc, zip_directory
from staywise.llm.tables import PAGES
from staywise.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    with_original,
    write_archives,
)
from staywise.sources.tables import create_small_dataframe
from tests.helpers import assert_tables_equal, run_sql, write_tables
from tests.llm.corpus import LONG_TEXT, collect_rows, add_conflicting_columns

RECORD_PAYLOAD = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
ZIP_MEMBERS = {
    "a.txt": b"plain" * 50,
    "é/b.bin": bytes(range(256)) * 9_000,
    "empty": b"",
}


def build_zip_archive(members, compression=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def test_job_matches_reference_sql(spark, tiny_data, tmp_path):
    html_payloads = [
        RECORD_PAYLOAD,
        None,
        "",
        RECORD_PAYLOAD,
        "é" * 50,
        "é" * 50,
        "y" * 99,
        "y" * 99,
        RECORD_PAYLOAD,
        LONG_TEXT,
    ]
    pages = [
        {"page_id": 5 - i, "url": f"http://example.com/{i % 2}", "html": html}
        for i, html in enumerate(html_payloads)
    ]
    for data_dir in (
        tiny_data,
        *(
            write_tables(tmp_path / f"{len(page_rows)} pages", {PAGES: page_rows})
            for page_rows in (pages, [])
        ),
    ):
        assert_tables_equal(
            jobs.archive_pages(spark, data_dir).toArrow(),
            run_sql(data_dir, jobs_sql.ARCHIVED_PAGES),
        )


def test_edge_case_pages_round_trip_through_valid_wacz_archives(spark, tmp_path):
    rows = [
        (None, "http://example.com/no-id", RECORD_PAYLOAD),
        (7, "http://example.com/b", RECORD_PAYLOAD),
        (7, "http://example.com/a", RECORD_PAYLOAD),
        (7, "http://example.com/a", RECORD_PAYLOAD),
        (8, "http://example.com/a b\r\nWARC-Type: forged", None),
        (9, None, "short"),
    ]
    output_dir = tmp_path / "with space"
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES.schema).coalesce(1),
        "digest",
        "payload",
        "first",
        "_salt",
    )
    records_df = read_records(
        read_index(write_archives(pages_df, str(output_dir), archive_bytes=600))
    )
    actual = collect_rows(with_original(records_df, ["url", "payload"]))
    assert Counter(
        (row["page_id"], row["url"], row["record_type"], row["payload"].decode())
        for row in actual
    ) == {
        (None, "http://example.com/no-id", "revisit", ""): 1,
        (7, "http://example.com/b", "revisit", ""): 1,
        (7, "http://example.com/a", "response", RECORD_PAYLOAD): 2,
        (8, "http://example.com/a%20b%0D%0AWARC-Type:%20forged", "response", ""): 1,
        (9, "urn:page:9", "response", "short"): 1,
    }
    originals = [row["original"] for row in actual if row["original"]]
    assert (
        originals
        == [{"url": "http://example.com/a", "payload": RECORD_PAYLOAD.encode()}] * 2
    )

    paths = list(output_dir.glob("*.wacz"))
    assert len(paths) > 1
    for path in paths:
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
    (output_dir / "left-by-a-lost-task.wacz").write_bytes(paths[0].read_bytes()[:100])
    assert read_index(list_archives(spark, str(output_dir))).count() == len(rows)


def test_reads_only_requested_byte_ranges_from_third_party_archive(spark, tmp_path):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n urn:wanted\r\nContent-Length: 5"
    record = header + b"\r\n\r\nhello\r\n\r\n"
    # Deliberately not a valid WARC record, so reading it would fail.
    invalid_record = b"?" * 40
    entries = [
        {"url": "urn:junk", "filename": "two.warc", "offset": "0", "length": "40"},
        {
            "url": "urn:wanted",
            "filename": "two.warc",
            "offset": "40",
            "length": str(len(record)),
            "status": 200,
        },
    ]
    lines = [
        "!meta 0 {}\n",
        *(f"key 20200101000000 {json.dumps(entry)}\n" for entry in entries),
    ]
    index = b"".join(gzip.compress(line.encode()) for line in lines)
    members = {
        "archive/one.warc": invalid_record,
        "indexes/index.cdx.gz": index,
        "archive/two.warc": invalid_record + record,
    }
    (tmp_path / "crawl.wacz").write_bytes(build_zip_archive(members))

    index_df = read_index(list_archives(spark, str(tmp_path)))
    (actual,) = read_records(index_df.filter("status = '200'")).collect()
    assert (actual.record_type, actual.url, actual.payload) == (
        "resource",
        "urn:wanted",
        b"hello",
    )
    with pytest.raises(
        PythonException, match="crawl.wacz: The bytes are not a whole WARC record"
    ):
        read_records(index_df).collect()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 300, 10])
def test_parses_zip_central_directory(monkeypatch, method, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    zip_bytes = build_zip_archive(
        ZIP_MEMBERS, method, comment=b"PK\x05\x06 in a comment is not the end record"
    )
    assert (b"PK\x06\x06" in zip_bytes) == (zip64_from <= 300)
    file = pa.BufferReader(zip_bytes)
    members = zip_directory.read_directory(file)
    assert {
        member.name: b"".join(zip_directory.read_member(file, member))
        for member in members
    } == ZIP_MEMBERS
    assert [member.size for member in members] == list(map(len, ZIP_MEMBERS.values()))


def test_corrupt_zip_raises_value_error():
    zip_bytes = build_zip_archive(ZIP_MEMBERS)
    assert zip_directory.read_directory(pa.BufferReader(build_zip_archive({}))) == []
    # Deliberately corrupted for the test.
    for corrupt_bytes in (
        b"",
        zip_bytes[:-5],
        zip_bytes[100:],
        zip_bytes.replace(b"PK\x01\x02", b"PK??"),
        zip_bytes.replace(b"plain", b"plaid"),
    ):
        with pytest.raises(ValueError):
            file = pa.BufferReader(corrupt_bytes)
            list(zip_directory.read_member(file, zip_directory.read_directory(file)[0]))


def test_surt_keys_group_urls_by_domain():
    assert (
        warc.to_surt_key("https://www.News.example.com:8080/A?b=1#top")
        == "com,example,news:8080)/a?b=1"
    )
    assert warc.to_surt_key("http://example.com") == "com,example)/"
