"""Serialize and parse a WARC record (ISO 28500): a version line, header fields and a length-delimited block."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from tidewatch.llm.zstd_frames import FormatError

# Versions and header fields required by the standard, for all records and by record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"

_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_FIELD = re.compile(r"([!#-'*+.^-`|~\w-]+):(.*)", re.ASCII)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record. ``fields`` has lowercase keys, and ``payload`` is the block minus any ``http_head``."""

    fields: dict[str, str]
    http_head: str | None
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and setting Content-Length from ``block``."""
    all_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def parse_record(data: bytes) -> Record:
    """Parse ``data`` as exactly one record, validating its fields, length and digests."""
    header, _, body = data.partition(BLANK_LINE)
    fields = _parse_fields(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise FormatError(
            f"the record does not end after its Content-Length of {length}"
        )

    block = body[:length]
    _check_digest(fields, "warc-block-digest", block)
    record = Record(fields, None, block)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        record = Record(fields, http_head.decode("latin-1"), payload)
    # For revisit, truncated and segmented records, the payload digest covers bytes stored elsewhere or not at all.
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", record.payload)
    return record


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = _LINE_CONTINUATION.sub(" ", header).split("\r\n")
    if version not in VERSIONS:
        raise FormatError("the record does not start with a known WARC version")
    fields = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise FormatError("a header line is not a named field")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value

    for name in (
        *MANDATORY_FIELDS,
        *REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise FormatError(f"the field {name} is missing")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise FormatError("the field warc-date is not a UTC time")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise FormatError("the field content-length is not a number")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify an ``algorithm:value`` digest encoded in base16 or base32. Unsupported algorithms are skipped."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise FormatError(f"the field {name} does not match the content")
