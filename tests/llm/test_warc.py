"""Tests that archives round-trip exactly, including with a plain Zstandard decoder. All pages are synthetic."""

import io
import random
import struct
from datetime import datetime

import pytest
import zstandard

from shelfwatch.llm.warc import (
    ArchiveOptions,
    fetch_records,
    read_archives,
    read_index,
    write_archives,
)
from shelfwatch.llm.warc_format import ArchiveReader
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 7, 1)


def test_pages_round_trip_with_large_payloads_deduplicated(
    spark, tmp_path, as_if_large
):
    archive_dir = f"{tmp_path}/odd näme"
    large_html = "é" * 50
    small_html = "x" * 99
    rows = [
        (n, f"http://a.example/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n" * 400_000])
    ]
    rows += [
        (21, None, large_html),
        (20, "http://b.example/é \r\nWARC-Type: x", large_html),
        (None, "", large_html),
    ]
    rows += [
        (30, "u", small_html),
        (31, "u", small_html),
        (40, "u", "y" * 100),
        (40, "u", "y" * 100),
    ]
    write_archives(table(spark, PAGES_SCHEMA, rows), archive_dir, CAPTURE_TIME)

    records = read_archives(spark, archive_dir).collect()
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    resolved = [
        (record.page_id, responses[record.refers_to or record.record_id].payload)
        for record in records
    ]
    assert_same_rows(
        resolved, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )
    revisits = {
        record.page_id: responses[record.refers_to].url
        for record in records
        if record.payload is None
    }
    assert revisits == dict.fromkeys(
        [21, None], "http://b.example/%C3%A9%20%0D%0AWARC-Type:%20x"
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, rows), archive_dir, CAPTURE_TIME)


def test_each_record_frame_decompresses_with_only_the_leading_dictionary(
    spark, tmp_path
):
    rng = random.Random(16)
    boilerplate = " ".join(random_words(rng, 100))
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"{boilerplate}<p>{' '.join(random_words(rng, 20))}</p>",
        )
        for n in range(1_000)
    ]
    options = ArchiveOptions(file_bytes=100_000, training_bytes=300_000)
    index = write_archives(
        table(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path),
        CAPTURE_TIME,
        options,
    ).collect()
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*.warc.zst")}
    assert len(files) > 1 and len(index) == len(rows)

    for entry in index[::50]:
        content = files[entry.archive]
        magic, dict_size = struct.unpack_from("<II", content)
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(
                zstandard.decompress(content[8 : 8 + dict_size])
            )
        )
        record = decoder.decompress(content[entry.offset : entry.offset + entry.length])
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert record.endswith(f"\r\n\r\n{rows[entry.page_id][2]}\r\n\r\n".encode())
        assert entry.length < 0.5 * len(zstandard.compress(record))
        assert (
            bytes(
                ArchiveReader(io.BytesIO(content)).record_at(entry.offset, entry.length)
            )
            == record
        )
    with pytest.raises(ValueError, match="ends within a record"):
        list(ArchiveReader(io.BytesIO(content[:-3])))


def test_fetch_reads_only_selected_records(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", f"page {n % 150} " * 30) for n in range(300)]
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, rows),
        str(tmp_path),
        CAPTURE_TIME,
        ArchiveOptions(file_bytes=5_000),
    )
    expected = read_archives(spark, str(tmp_path)).filter("page_id % 7 = 0").collect()
    for entry in index_df.filter("page_id % 7 != 0").collect():
        with (tmp_path / entry.archive).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))

    selected_df = read_index(spark, str(tmp_path)).filter("page_id % 7 = 0")
    assert_same_rows(fetch_records(selected_df, str(tmp_path)), expected)
    assert {record.record_type for record in expected} == {"response", "revisit"}
    assert not fetch_records(
        selected_df.selectExpr("archive", "offset", "int(NULL) AS length"),
        str(tmp_path),
    ).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert not write_archives(
        table(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURE_TIME
    ).collect()
    assert not read_archives(spark, str(tmp_path)).collect()
