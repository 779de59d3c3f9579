"""Support for Zstandard files (RFC 8878) that start with an embedded dictionary, such as ``.warc.zst`` archives."""

import re
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, skippable frames and the skippable frame that holds the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
RLE_BLOCK_TYPE = 1

# Frames that declare a larger size are treated as corrupt. Spark's limit for a single value is twice this.
MAX_CONTENT_BYTES = 1 << 30
SEARCH_BYTES = 1 << 16

_FRAME_START = re.compile(
    b"|".join(
        re.escape(struct.pack("<I", magic)) for magic in (FRAME_MAGIC, DICTIONARY_MAGIC)
    )
)


class FormatError(ValueError):
    """Raised when the input does not conform to the expected format."""


class Frame(NamedTuple):
    """The decompressed ``content`` of the frame at ``offset``, or an ``error`` message if it is unreadable."""

    offset: int
    content: bytes | None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield decoded frames one at a time. If corruption hides a frame boundary, scan ahead to the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            if _number(magic) == FRAME_MAGIC:
                frame = _decode(offset, _read_frame_body(stream, magic), decompressor)
                if frame.error and not _is_at_frame_boundary(stream):
                    raise FormatError(frame.error)
                yield frame
            elif _number(magic) in SKIPPABLE_MAGICS:
                payload = _read_exactly(stream, _number(_read_exactly(stream, 4)))
                if _number(magic) == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(payload)
            else:
                raise FormatError("no Zstandard frame starts here")
        except (FormatError, zstandard.ZstdError) as error:
            _seek_frame(stream, offset + 1)
            yield Frame(
                offset, None, f"{error}; {stream.tell() - offset} bytes are unreadable"
            )


def _is_at_frame_boundary(stream: BinaryIO) -> bool:
    position, magic = stream.tell(), stream.read(4)
    stream.seek(position)
    return (
        not magic or _number(magic) == FRAME_MAGIC or _number(magic) in SKIPPABLE_MAGICS
    )


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first compressed-frame or dictionary magic number at or after ``start``, or to EOF if none."""
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(SEARCH_BYTES):
        buffer = buffer[-3:] + chunk
        if match := _FRAME_START.search(buffer):
            stream.seek(stream.tell() - len(buffer) + match.start())
            return


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if _number(dictionary[:4]) == FRAME_MAGIC:
        dictionary = _decompress(dictionary, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Frame:
    try:
        return Frame(offset, _decompress(frame, decompressor))
    except (FormatError, zstandard.ZstdError) as error:
        return Frame(offset, None, str(error))


def _decompress(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_CONTENT_BYTES:
        raise FormatError("the frame is too large")
    return decompressor.decompress(frame, max_output_size=MAX_CONTENT_BYTES)


def _read_frame_body(stream: BinaryIO, magic: bytes) -> bytes:
    """Read a frame block by block, since only block headers record a compressed size."""
    header = magic + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        size, flags = divmod(_number(block_header), 8)
        block_type, is_last = divmod(flags, 2)
        parts += [
            block_header,
            _read_exactly(stream, 1 if block_type == RLE_BLOCK_TYPE else size),
        ]
    if zstandard.get_frame_parameters(header).has_checksum:
        parts.append(_read_exactly(stream, 4))
    return b"".join(parts)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if size > MAX_CONTENT_BYTES or len(data := stream.read(size)) < size:
        raise FormatError("the frame is cut off")
    return data


def _number(data: bytes) -> int:
    return int.from_bytes(data, "little")
