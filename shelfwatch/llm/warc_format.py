"""WARC 1.1 records in Zstandard files, following the IIPC's "Zstandard Compression for WARC Files".

Each file starts with a skippable frame containing a compression dictionary, followed by one frame per record.
This allows random access by offset while still compressing shared headers and markup to almost nothing.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# The magic number of the dictionary's skippable frame; the frame's size follows it.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"

_MAX_DICTIONARY_BYTES = 110 << 10
_MIN_DICTIONARY_BYTES = 1 << 10
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 50
_MIN_SAMPLES = 16
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields (excluding ``Content-Length``) and a content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip(" ")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", 0))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("A frame doesn't hold exactly one WARC record.")
        return cls(fields, body[:length])

    def __bytes__(self) -> bytes:
        lines = "".join(f"{name}: {value}\r\n" for name, value in self.fields.items())
        return (
            f"WARC/1.1\r\n{lines}Content-Length: {len(self.block)}".encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )

    def http_body(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]


def train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard compression dictionary on ``records``, which must not be empty."""
    dict_size = sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    dict_size = min(max(dict_size, _MIN_DICTIONARY_BYTES), _MAX_DICTIONARY_BYTES)
    # Training fails with too few samples but accepts duplicates, so repeat the records to reach the minimum.
    samples = list(records) * (_MIN_SAMPLES // len(records) + 1)
    return zstandard.train_dictionary(
        dict_size, samples, k=512, d=8, f=18, steps=1, split_point=1.0, level=level
    )


class ArchiveWriter:
    """Writes the dictionary frame on construction, then one frame per added record."""

    def __init__(
        self, stream: BinaryIO, dictionary: zstandard.ZstdCompressionDict, level: int
    ):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        self.size = stream.write(
            struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        length = self._stream.write(self._compressor.compress(record))
        self.size += length
        return self.size - length, length


class ArchiveReader:
    """Reads an archive from a stream positioned at its start. Truncated or corrupt files raise an error."""

    def __init__(self, stream: BinaryIO):
        magic, size = struct.unpack(
            _FRAME_HEADER, stream.read(struct.calcsize(_FRAME_HEADER))
        )
        if magic != DICTIONARY_MAGIC:
            raise ValueError("The archive doesn't begin with a dictionary frame.")
        dictionary = stream.read(size)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def __iter__(self) -> Iterator[Record]:
        buffer = b""
        while buffer := buffer or self._stream.read(_READ_BYTES):
            frame_decoder = self._decompressor.decompressobj()
            decompressed_chunks = [frame_decoder.decompress(buffer)]
            while not frame_decoder.eof:
                if not (chunk := self._stream.read(_READ_BYTES)):
                    raise ValueError("The archive ends within a record.")
                decompressed_chunks.append(frame_decoder.decompress(chunk))
            buffer = frame_decoder.unused_data
            yield Record.parse(b"".join(decompressed_chunks))

    def record_at(self, offset: int, length: int) -> Record:
        self._stream.seek(offset)
        return Record.parse(self._decompressor.decompress(self._stream.read(length)))
