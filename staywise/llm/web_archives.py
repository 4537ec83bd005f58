"""Read and write WACZ web archives: ZIP files with WARC files under ``archive/`` and indexes under ``indexes/``.

Reading takes two steps. ``read_index`` parses each archive's central directory and indexes to get every record's
byte range in the ZIP file. After optional filtering, ``read_records`` fetches only the selected ranges, so nothing
is extracted and many tasks can read a large archive in parallel. Tasks access files through PyArrow, which
supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import warc, zip_directory
from staywise.llm.columns import map_rows, sanitize_text
from staywise.operators.execution import spread
from staywise.operators.joins import lookup_join
from staywise.sources import files
from staywise.sources.scratch import stage

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30

_MAX_ARCHIVE_RECORDS = 250_000
# Records that start in the same range of this size go to one task and are fetched in one buffered read.
_READ_RANGE_BYTES = 2**20
_MANIFEST_FILE = "manifest.parquet"
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_SCHEMA = "archive string, offset long, length long, url string, timestamp string, mime string, status string"
_RECORDS_SCHEMA = """archive string, offset long, record_id string, record_type string, url string, page_id long,
    refers_to_record string, stated_digest string, payload binary"""


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the archive paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` becomes the response record
    and the rest become revisit records. Null IDs sort last, ties are broken by URL, and exact duplicates of the
    response row are also written as responses. Null HTML becomes an empty payload, and long HTML is not truncated.
    Pages without a URL get a ``urn:page:`` URN. All other columns are ignored, and empty input writes no archives.

    Each task attempt writes its own files; only those listed in the manifest are considered committed.
    """
    spark = pages_df.sparkSession
    uri = files.qualify_path(spark, output_dir)
    capture_time = (captured_at or dt.datetime.now()).astimezone(dt.UTC)
    page_id = F.col("page_id").cast("long")
    payload = sanitize_text("html").cast("binary")
    url = F.coalesce(
        F.nullif(sanitize_text("url"), F.lit("")),
        F.concat_ws(":", F.lit("urn:page"), page_id),
    )
    page = F.struct(
        page_id.isNull().alias("is_last"), page_id.alias("id"), url.alias("url")
    )
    hashed_df = pages_df.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )

    by_digest = hashed_df.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.min("page").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    captures_df = lookup_join(
        hashed_df, duplicates_df.drop("copies"), ["digest"], "page", "left", sparse=True
    )

    def write_partition(captures: Iterator[dict]) -> Iterator[dict]:
        for first_capture in captures:
            filename = f"{uuid.uuid4().hex}.wacz"
            fs, path = _resolve_uri(uri)
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", buffer_size=_READ_RANGE_BYTES
            ) as stream:
                record_count = _write_archive(
                    stream,
                    chain([first_capture], captures),
                    capture_time,
                    archive_bytes,
                )
            yield {"name": filename, "records": record_count}

    map_rows(captures_df, write_partition, "name string, records long").write.parquet(
        files.join(output_dir, _MANIFEST_FILE)
    )
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List ``archive`` paths from the directory's manifest, or all its WACZ files if there is no manifest."""
    manifest_path = files.join(directory, _MANIFEST_FILE)
    if files.exists(spark, manifest_path):
        path = F.concat_ws("/", F.lit(files.qualify_path(spark, directory)), "name")
        return (
            spark.read.schema("name string")
            .parquet(manifest_path)
            .select(path.alias("archive"))
        )
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("archive"))


def read_index(archives_df: DataFrame) -> DataFrame:
    """Return one row per indexed record in each ``archive``, with its URL and ZIP file ``offset`` and ``length``.

    Null paths are skipped and duplicate paths are read once. Indexes may be stored, deflated or gzipped. If an
    archive is corrupt, has no index or applies ZIP compression to its WARC files, the job fails and reports its path.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_archive(row["archive"]) as file:
                yield from ({**row, **entry} for entry in _read_index_entries(file))

    return map_rows(
        spread(archives_df.select("archive").dropna(), "archive").distinct(),
        read_partition,
        _INDEX_SCHEMA,
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the main header fields and ``payload`` of each indexed record. Revisit records have an empty payload."""

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with _open_archive(archive) as file:
                for _, range_entries in groupby(
                    archive_entries, lambda entry: entry["stretch"]
                ):
                    yield from _read_record_range(file, list(range_entries))

    ranges_df = index_df.selectExpr(
        "archive", "offset", "length", f"offset div {_READ_RANGE_BYTES} AS stretch"
    ).dropna()
    return map_rows(
        spread(ranges_df, "archive", "stretch").sortWithinPartitions(
            "archive", "offset"
        ),
        read_partition,
        _RECORDS_SCHEMA,
    )


def with_original(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, if it is in the input.

    The input is staged, so drop the payloads first unless they are needed.
    """
    records_df = stage(records_df.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.filter(is_revisit)
    responses_df = records_df.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.struct(*columns).alias("original"),
    )
    join_keys = ["refers_to_record"]
    originals_df = responses_df.join(
        revisits_df.select(join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    resolved_df = lookup_join(revisits_df, originals_df, join_keys, "record_id", "left")
    return records_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _write_archive(
    stream: pa.NativeFile,
    captures: Iterator[dict],
    captured_at: dt.datetime,
    archive_bytes: int,
) -> int:
    """Write captures until the archive reaches its size or record limit, and return the record count."""
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    index_lines = []
    bytes_written = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as zip_file:
        with zip_file.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for capture in captures:
                record, entry = _pack_capture(capture, warc_date)
                member.write(record)
                checksum.update(record)
                location = {
                    "filename": "data.warc.gz",
                    "offset": bytes_written,
                    "length": len(record),
                }
                index_lines.append(
                    f"{warc.to_surt_key(entry['url'])} {timestamp} {json.dumps(entry | location)}\n"
                )
                bytes_written += len(record)
                if (
                    bytes_written >= archive_bytes
                    or len(index_lines) >= _MAX_ARCHIVE_RECORDS
                ):
                    break
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": basename(info.filename),
                "path": info.filename,
                "hash": f"sha256:{digest}",
                "bytes": info.file_size,
            }
            for info, digest in zip(
                zip_file.infolist(),
                (checksum.hexdigest(), hashlib.sha256(index).hexdigest()),
            )
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": warc_date,
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _pack_capture(capture: dict, warc_date: str) -> tuple[bytes, dict]:
    """Return the serialized WARC record and index entry for a captured page."""
    page = capture["page"]
    original_page = capture["first"]
    digest = f"sha256:{capture['digest']}"

    def make_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target['id'], target['url'], digest, warc_date))).urn}>"

    is_revisit = original_page not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc.escape_header_url(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["id"],
    }
    if is_revisit:
        fields["WARC-Profile"], fields["WARC-Refers-To"] = (
            warc.IDENTICAL_PAYLOAD_PROFILE,
            make_record_id(original_page),
        )
        fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
            warc.escape_header_url(original_page["url"]),
            warc_date,
        )
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(capture['payload'])}"
    record = warc.pack_record(fields, header, b"" if is_revisit else capture["payload"])
    mime = "warc/revisit" if is_revisit else "text/html"
    return record, {
        "url": fields["WARC-Target-URI"],
        "mime": mime,
        "status": "200",
        "digest": digest,
    }


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.read_directory(file)
    indexes = [
        member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
    ]
    if not indexes:
        raise ValueError("It has no index")
    warc_ranges = {
        basename(member.name): (zip_directory.data_offset(file, member), member.size)
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    for index in indexes:
        chunks = zip_directory.read_member(file, index)
        for line in _iter_index_lines(
            zip_directory.inflate(chunks, zip_directory.GZIP)
            if index.name.endswith(".gz")
            else chunks
        ):
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            start, size = warc_ranges.get(basename(entry["filename"]), (0, -1))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= size:
                raise ValueError(
                    f"{index.name} names a range that is not in a stored member {entry['filename']}"
                )
            metadata = {
                name: str(entry[name])
                for name in ("url", "mime", "status")
                if entry.get(name) is not None
            }
            yield {
                "offset": start + offset,
                "length": length,
                "timestamp": timestamp,
                **metadata,
            }


def _iter_index_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield index lines, skipping blank lines and ``!meta`` headers."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )


def _read_record_range(file: pa.NativeFile, entries: Sequence[dict]) -> Iterator[dict]:
    start = entries[0]["offset"]
    end = max(entry["offset"] + entry["length"] for entry in entries)
    data = zip_directory.read_range(file, start, end - start)
    for entry in entries:
        pos = entry["offset"] - start
        fields, payload = warc.unpack_record(data[pos : pos + entry["length"]])
        page_id = fields.get("warc-page-id", "")
        yield {
            **entry,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "page_id": (
                int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None
            ),
            "refers_to_record": fields.get("warc-refers-to"),
            "stated_digest": fields.get("warc-payload-digest"),
            "payload": payload,
        }


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_uri(archive)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
        raise ValueError(f"Cannot read the archive {archive}: {error}") from error


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, with ``s3a`` or ``s3n`` for S3) to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", re.sub(r"^/", "file:/", uri)), safe="/:@")
    )
