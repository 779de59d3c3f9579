"""Read and write web archives in the ``.warc.zst`` format.

An archive starts with a skippable frame containing a compression dictionary, followed by one
Zstandard frame per record. Each task processes whole archives, decoding one record at a time.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.batches import CHUNK_BYTES, iter_chunks, limit_arrow_batch_size
from tidewatch.llm.columns import sanitize_text, select_with_results
from tidewatch.llm.staging import stage, resolve_task_file_system
from tidewatch.llm.warc_records import format_record, parse_record
from tidewatch.llm.zstd_frames import (
    FormatError,
    Frame,
    build_dictionary_frame,
    read_frames,
)
from tidewatch.storage import Folder, temporary_tables

RECORD_COLUMNS = """archive string, offset long, record_type string, record_id string, target_uri string,
    refers_to string, fields map<string, string>, http_head string, payload binary, error string"""
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
# WARC extension field that holds the id of the record's source page.
PAGE_ID_FIELD = "page-id"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

MAX_LOADED_BYTES = 32 << 20
MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 110 << 10
# Maximum page count and page size for the dictionary training sample.
DICTIONARY_PAGES = 1_000
DICTIONARY_PAGE_BYTES = 64 << 10


def read_archives(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` as one row per record, with the ``RECORD_COLUMNS`` schema.

    Records that fail frame, field, length or digest validation have only ``archive``, ``offset`` and ``error``
    set, and reading resumes at the next frame. Empty files and folders produce no rows. Spark loads files of
    up to ``max_loaded_bytes`` in full; larger files are streamed by the task, so they don't have to fit in memory.
    """
    limit_arrow_batch_size(spark)
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_loaded_bytes).select("path")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                map(unquote, batch["path"].to_pylist()), batch["content"]
            ):
                with (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else _open(archive_path)
                ) as stream:
                    yield from _read_record_batches(archive_path, stream, schema)

    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to, or null for other records.

    ``records`` is scanned three times, so stage the required columns first.
    """
    originals = stage(
        records.where(F.col("record_type") != "revisit")
        .join(
            records.select(F.col("refers_to").alias("record_id")).distinct(),
            "record_id",
            "semi",
        )
        .groupBy("record_id")
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    # Salt null join keys with the record id to avoid skew; they would otherwise all land in one partition.
    join_key = F.coalesce(
        records["refers_to"], F.concat(F.lit("-"), records["record_id"])
    )
    joined = records.join(originals, join_key == originals["record_id"], "left")
    return select_with_results(joined, records, {"original": originals["original"]})


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new ``folder``, with one archive per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and its duplicates become revisit records. Rows that tie for that id or have a null id are all responses.
    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Empty input produces
    no archives. Payloads are never truncated, and other columns are ignored.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = sanitize_text(html_column).cast("binary")
    captures = pages.select(id_column, url_column, payload, F.sha2(payload, 256)).toDF(
        "id", "url", "payload", "digest"
    )
    dictionary = _train_dictionary(captures)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    with temporary_tables(), folder.publish() as staging_folder:
        records = captures.join(
            _find_revisits(captures, min_revisit_bytes), ["id", "digest"], "left"
        ).select(
            F.col("id").cast("string"),
            "url",
            "digest",
            "payload",
            _record_id(F.col("id")).alias("record_id"),
            F.when(F.col("original").isNotNull(), _record_id(F.col("original"))).alias(
                "refers_to"
            ),
        )
        output_dir = staging_folder.path

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in iter_chunks(batches, "payload")
                for row in batch.to_pylist()
            )
            _write_archive(
                output_dir, (_format_page_record(row, date) for row in rows), dictionary
            )
            return iter(())

        records.mapInArrow(write_partition, "archive string").write.format("noop").mode(
            "append"
        ).save()
        staging_folder.write_text("_SUCCESS", "")


def _open(path: str) -> BinaryIO:
    fs, location = resolve_task_file_system(path)
    return io.BufferedReader(fs.open_input_file(location), CHUNK_BYTES)


def _read_record_batches(
    archive_path: str, stream: BinaryIO, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for frame in read_frames(stream):
        rows.append(
            {"archive": archive_path, "offset": frame.offset, **_frame_to_row(frame)}
        )
        batch_bytes += len(archive_path) + len(frame.content or b"")
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _frame_to_row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except FormatError as error:
        return {"error": str(error)}
    return record._asdict() | {
        column: record.fields.get(name) for column, name in FIELD_COLUMNS.items()
    }


def _train_dictionary(captures: DataFrame) -> bytes:
    """Train a compression dictionary on a sample of payloads. Return empty bytes if there are too few."""
    small_captures = captures.where(
        F.length("payload").between(1, DICTIONARY_PAGE_BYTES)
    )
    # Downsample before the limit so that each task doesn't send a full sample of its own.
    downsampled = small_captures.where(
        F.pmod(F.xxhash64("id"), F.lit(captures.count() // DICTIONARY_PAGES + 1)) == 0
    )
    sample = (
        downsampled.select("payload")
        .limit(DICTIONARY_PAGES)
        .toArrow()["payload"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``id``, ``digest`` and ``original`` page id for each page with a duplicate payload."""
    digests = stage(
        captures.where(F.length("payload") >= min_bytes).select("id", "digest")
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = digests.join(stage(digest_stats.where("copies > 1")), "digest").where(
        F.col("id") > F.col("original")
    )
    return stage(duplicates.select("id", "digest", "original").distinct())


def _record_id(page_id: Column) -> Column:
    """Build a deterministic record id, so revisits can derive their original's id and task retries reproduce it."""
    return F.concat(
        F.lit("<urn:sha256:"),
        F.sha2(F.concat_ws(" ", "digest", page_id), 256),
        F.lit(">"),
    )


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        PAGE_ID_FIELD.title(): page["id"] and quote(page["id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        fields,
        http_head % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _write_archive(
    output_dir: str, records: Iterator[bytes], dictionary: bytes
) -> None:
    """Write to a hidden temporary file, then rename it to the partition's file so that task retries are idempotent."""
    if (first_record := next(records, None)) is None:
        return
    fs, location = resolve_task_file_system(output_dir)
    fs.create_dir(location)
    temp_path = f"{location}/_attempt-{uuid.uuid4().hex}"
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    with fs.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as archive:
        archive.write(build_dictionary_frame(dictionary) if dictionary else b"")
        for record in chain([first_record], records):
            archive.write(compressor.compress(record))
    fs.move(temp_path, f"{location}/part-{TaskContext.get().partitionId():06}.warc.zst")
