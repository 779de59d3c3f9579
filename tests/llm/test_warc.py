"""WARC read and write tests. All archives are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.helpers import table, values
from tests.llm.corpus import generate_text, with_conflicting_columns
from tidewatch.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tidewatch.llm.warc_records import parse_record
from tidewatch.llm.zstd_frames import FormatError, read_frames

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(body, extra_headers=b""):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        b"warc-target-uri: http://example.com/\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (extra_headers, len(body), body)
    )


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        2_000,
        [make_warc_record(generate_text(seed, 20).encode()) for seed in range(200)],
    )


def round_trip(spark, folder, pages):
    write_archives(pages, folder / "crawl")
    records_df = read_archives(spark, (folder / "crawl").path)
    return records_df.withColumn("page_id", F.col("fields")[PAGE_ID_FIELD].cast("long"))


@pytest.mark.parametrize("max_loaded_bytes", [0, 10**9], ids=["streamed", "loaded"])
def test_reads_archives_with_plain_compressed_or_no_dictionary(
    spark, tmp_path, dictionary, max_loaded_bytes
):
    bodies = [b"", b"\r\n\r\n", b"x" * 500_000, generate_text(1, 60_000).encode()]
    dictionary_cases = {
        "plain 100%": (make_skippable_frame(0xD, dictionary.as_bytes()), dictionary),
        "packed": (
            make_skippable_frame(0xD, zstandard.compress(dictionary.as_bytes())),
            dictionary,
        ),
        "none": (b"", None),
    }
    for name, (dict_frame, dict_data) in dictionary_cases.items():
        frames = [
            zstandard.ZstdCompressor(dict_data=dict_data).compress(
                make_warc_record(body)
            )
            for body in bodies
        ]
        (tmp_path / f"{name}.warc.zst").write_bytes(
            dict_frame + make_skippable_frame(0, b"an extension").join(frames)
        )
    (tmp_path / "empty.warc.zst").touch()
    actual = values(
        read_archives(spark, str(tmp_path), max_loaded_bytes),
        "error",
        "target_uri",
        "payload",
    )
    assert actual == sorted((None, "http://example.com/", body) for body in bodies * 3)


def test_reports_corrupt_records_and_preserves_valid_records(
    spark, tmp_path, dictionary
):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frames = [
        compress(make_warc_record(b"first")),
        compress(make_warc_record(b"wrong checksum"))[:-4] + bytes(4),
        zstandard.ZstdCompressor(dict_data=dictionary).compress(
            make_warc_record(b"its dictionary is missing")
        ),
        compress(make_warc_record(b"two") + make_warc_record(b"in one frame")),
        compress(make_warc_record(b"second")),
        compress(make_warc_record(b"cut off"))[:-9],
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "other.warc.zst").write_bytes(b"not Zstandard")
    records_df = read_archives(spark, str(tmp_path))
    offsets, payloads, errors = zip(
        *values(
            records_df.filter("archive LIKE '%damaged.warc%'"),
            "offset",
            "payload",
            "error",
        )
    )
    assert list(offsets) == [sum(map(len, frames[:count])) for count in range(6)]
    assert payloads == (b"first", None, None, None, b"second", None)
    assert [error is None for error in errors] == [
        payload is not None for payload in payloads
    ]
    assert records_df.filter("error LIKE 'no Zstandard frame%'").count() == 1


def test_bit_flip_does_not_affect_other_records(monkeypatch):
    monkeypatch.setattr("tidewatch.llm.zstd_frames.SEARCH_BYTES", 7)
    records = [make_warc_record(generate_text(seed, 10).encode()) for seed in range(8)]
    first, second, *rest = map(
        zstandard.ZstdCompressor(write_checksum=True).compress, records
    )
    for bit in range(8 * len(second)):
        corrupted = (int.from_bytes(second) ^ 1 << bit).to_bytes(len(second))
        actual = [
            frame.content
            for frame in read_frames(io.BytesIO(b"".join([first, corrupted, *rest])))
        ]
        # Clearing the checksum flag leaves a valid frame followed by four trailing checksum bytes.
        assert actual in (
            records,
            [records[0], None, *records[2:]],
            [*records[:2], None, *records[2:]],
        )


@pytest.mark.parametrize("max_loaded_bytes", [0, 10**9], ids=["streamed", "loaded"])
def test_reading_resumes_after_truncated_frame_and_garbage_bytes(
    spark, tmp_path, max_loaded_bytes
):
    first, to_truncate, second, third = (
        zstandard.compress(make_warc_record(body))
        for body in (b"1", b"torn", b"2", b"3")
    )
    (tmp_path / "torn.warc.zst").write_bytes(
        first + to_truncate[:40] + second + bytes(3_000_000) + third + b"end"
    )
    payloads = values(
        read_archives(spark, str(tmp_path), max_loaded_bytes), "payload", by="offset"
    )
    assert payloads == [b"1", None, b"2", None, b"3", None]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Length: 4", b"Length: 3", "Content-Length"),
        (b"Length: 4", b"Length: 5", "Content-Length"),
        (b"Length: 4", b"Length: -4", "not a number"),
        (b"2020-01-02T", b"yesterday ", "warc-date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"warc-target-uri", b"Other", "warc-target-uri"),
        (b"WARC-Type: ", b"WARC-Type ", "named field"),
        (b"body", b"bodY", "warc-block-digest"),
    ],
)
def test_validates_headers_lengths_and_digests(old, new, complaint):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    valid_record = make_warc_record(
        b"body", b"WARC-Block-Digest: sha1:%s\r\nNote: folded\r\n\tline\r\n" % digest
    )
    assert parse_record(valid_record).fields["note"] == "folded line"
    with pytest.raises(FormatError, match=complaint):
        parse_record(valid_record.replace(old, new))


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, folder
):
    long_html, short_html = "é" * 50, "x" * 99
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (n, "http://example.com/", html)
            for n, html in enumerate([long_html, short_html] * 3)
        ],
    )
    resolved_df = resolve_revisits(
        round_trip(spark, folder, pages.repartition(3)), ["page_id", "payload"]
    )
    assert values(resolved_df, "record_type", "payload", "original", by="page_id") == [
        ("response", long_html.encode(), None),
        ("response", short_html.encode(), None),
        *[
            ("revisit", b"", (0, long_html.encode())),
            ("response", short_html.encode(), None),
        ]
        * 2,
    ]


def test_handles_edge_case_pages(spark, folder):
    text = generate_text(1, 50)
    large_text = generate_text(2, 400_000)
    pages = [
        (None, None, None),
        (None, "", text),
        *[(1, "u", text)] * 2,
        (2, "a b\r\nX: é", text),
        (3, "u", large_text),
    ]
    records_df = round_trip(
        spark, folder, with_conflicting_columns(table(spark, PAGES_SCHEMA, pages))
    )
    assert Counter(
        values(records_df, "page_id", "target_uri", "record_type", "payload", "error")
    ) == {
        (None, "about:blank", "response", b"", None): 1,
        (None, "about:blank", "response", text.encode(), None): 1,
        (1, "u", "response", text.encode(), None): 2,
        (2, "a%20b%0D%0AX:%20%C3%A9", "revisit", b"", None): 1,
        (3, "u", "response", large_text.encode(), None): 1,
    }
    assert resolve_revisits(records_df, ["page_id"]).count() == len(pages)


def test_empty_input_produces_no_records(spark, folder):
    assert round_trip(spark, folder, table(spark, PAGES_SCHEMA, [])).isEmpty()


def test_sample_pages_round_trip_with_dictionary_compression(spark, samples, folder):
    pages = spark.read.parquet(str(samples / "sf0.01/pages.parquet"))
    records_df = round_trip(spark, folder, pages).withColumn(
        "html", F.col("payload").cast("string")
    )
    assert values(records_df, "page_id", "target_uri", "html") == values(pages)
    [archive] = Path(folder.path).glob("crawl/*.warc.zst")
    assert archive.read_bytes().startswith(make_skippable_frame(0xD, b"")[:4])
