"""Read and write web pages as dictionary-compressed WARC files.

Each task trains a compression dictionary on its first records and streams its pages to its own files, so writing
does not shuffle the pages. Only duplicate payloads are looked up, so that they can be stored once.
I/O uses Arrow filesystems: local or mounted directories, HDFS, S3, GCS and Azure.

Files are renamed to their final name only once complete. Task retries are idempotent: they write the same bytes
under the same name.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.llm.batches import bounded_batches
from shelfwatch.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    Record,
    train_dictionary,
)
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.sources.files import Location
from shelfwatch.sources.scratch import materialize

_INDEX_SCHEMA = (
    "page_id bigint, url string, archive string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to string, "
    "payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2_000


@dataclass(frozen=True)
class ArchiveOptions:
    """Target file size, dictionary training sample size, minimum payload size to deduplicate, and compression level."""

    file_bytes: int = 128 << 20
    training_bytes: int = 4 << 20
    min_revisit_bytes: int = 100
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per row (``page_id, url, html``), dated ``captured`` (UTC), to a new or empty ``folder``.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id becomes a response record, and the rest become revisit records that refer to it. Returns the
    index, which is also saved under ``_index``: ``page_id, url`` and each record frame's ``archive, offset, length``.

    Null html becomes an empty payload, a null URL is written as ``about:blank``, and characters invalid in a URI are
    percent-encoded. Duplicate rows produce identical records, and rows tied for the smallest id are all responses.
    Null ids sort last. Empty input produces no archives, and extra columns are ignored.
    """
    spark = pages.sparkSession
    location = Location(spark, folder)
    if location.children():
        raise FileExistsError(f"The folder {folder} isn't empty.")
    uri = location.uri()
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in bounded_batches(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        records = (
            (
                {"page_id": row["page_id"], "url": row["url"]},
                bytes(_build_page_record(row, date)),
            )
            for row in rows
        )
        file_prefix = f"part-{TaskContext.get().partitionId():05d}"
        return _to_record_batches(
            _write_files(records, uri, file_prefix, date, options), schema
        )

    sorted_pages = _mark_duplicate_payloads(
        pages, options.min_revisit_bytes
    ).sortWithinPartitions("digest", "page_id", "url")
    sorted_pages.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/_index/records"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations written by ``write_archives``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/_index/records")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from all archives in ``folder``, streaming one file at a time.

    The columns are ``page_id, url, record_id, record_type, refers_to`` (for a revisit, the original response's
    record id), ``payload_digest`` (as declared in the header) and ``payload`` (null for a revisit).
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (
            unquote(path.rpartition("/")[2])
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        return _to_record_batches(
            (row for name in file_names for row in _read_file(uri, name)), schema
        )

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.zst").select(
        "path"
    )
    return files.mapInArrow(read_partition, _RECORD_SCHEMA)


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for ``index_entries``, reading only their frames. The schema matches ``read_archives``.

    Returns one record per entry, including duplicates. Entries with a null archive, offset or length are skipped.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    uri = Location(index_entries.sparkSession, folder).uri()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_by_file = groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("archive"),
        )
        return _to_record_batches(
            (
                row
                for name, entries in entries_by_file
                for row in _read_frames(uri, name, entries)
            ),
            schema,
        )

    locations = index_entries.select("archive", "offset", "length").dropna()
    return (
        locations.repartition("archive")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch_partition, _RECORD_SCHEMA)
    )


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``digest`` and, for revisits, the id and URL of the ``original``."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    ).alias("original")
    digest_groups = (
        payloads.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(canonical_page, F.count("*").alias("copies"))
    )
    duplicates = materialize(digest_groups.where("copies > 1").drop("copies"))
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    )
    return skew_safe_join(
        payloads, duplicates, ["digest"], spread_by=["page_id"]
    ).withColumn("original", original)


def _build_page_record(page: dict, date: str) -> Record:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = str(page["page_id"])
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return Record(
        fields,
        http_header % len(page["payload"]) + (b"" if original else page["payload"]),
    )


def _build_warcinfo_record(uri: str, name: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, uri, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: shelfwatch\r\nformat: WARC File Format 1.1\r\n")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _write_files(
    records: Iterator[tuple[dict, bytes]],
    uri: str,
    file_prefix: str,
    date: str,
    options: ArchiveOptions,
) -> Iterator[dict]:
    """Write one partition's records, yielding each index entry with its archive, offset and length added."""
    samples, sample_bytes = [], 0
    while sample_bytes < options.training_bytes and (
        next_record := next(records, None)
    ):
        samples.append(next_record)
        sample_bytes += len(next_record[1])
    if not samples:
        return
    dictionary = train_dictionary([record for _, record in samples], options.level)
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(folder)

    records = chain(samples, records)
    for file_index, next_record in zip(count(), records):
        name = f"{file_prefix}-{file_index:03d}.warc.zst"
        temp_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            writer = ArchiveWriter(stream, dictionary, options.level)
            writer.add(bytes(_build_warcinfo_record(uri, name, date)))
            for entry, record in chain([next_record], records):
                offset, length = writer.add(record)
                yield entry | {"archive": name, "offset": offset, "length": length}
                if writer.size >= options.file_bytes:
                    break
        file_system.move(temp_path, f"{folder}/{name}")


def _read_file(uri: str, name: str) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(uri)
    with file_system.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for record in ArchiveReader(stream):
            if record.fields["WARC-Type"] in ("response", "revisit"):
                yield _record_to_row(record)


def _read_frames(uri: str, name: str, entries: Iterator[dict]) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(uri)
    with file_system.open_input_file(f"{folder}/{name}") as file:
        reader = ArchiveReader(file)
        for entry in entries:
            yield _record_to_row(reader.record_at(entry["offset"], entry["length"]))


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": fields.get("WARC-Payload-Digest"),
        "payload": record.http_body() if fields["WARC-Type"] == "response" else None,
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
