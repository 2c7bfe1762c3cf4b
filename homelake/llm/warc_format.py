"""Encode and decode Zstandard WARC archives: a dictionary in a skippable frame, then one frame per WARC record."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from io import SEEK_END
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame, the 16 skippable frame types, and the skippable frame holding the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MAX_RECORD_BYTES = 2**30
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_FRAME_START_PATTERN = re.compile(
    b"|".join(
        re.escape(magic.to_bytes(4, "little"))
        for magic in (FRAME_MAGIC, DICTIONARY_MAGIC)
    )
)
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 * 2**10
_TRAINING_BYTES = 2 * 2**20
_SEARCH_BYTES = 2**16
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers (with lowercase keys) and payload, validating its length and digests."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"unknown version {version[:20]!r}")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcError("malformed header line")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing headers: {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise WarcError(
            f"the frame does not hold one record of length {headers['content-length'][:20]}"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcError(f"wrong {header_name}")


def compress_archive(records: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield an archive's frames. The dictionary is trained on the first records, or omitted if there are too few."""
    records = iter(records)
    training_records = []
    n_bytes = 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        n_bytes += len(record)
    try:
        samples = [record[:_DICTIONARY_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(compressed_dict).to_bytes(
            4, "little"
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(training_records, records))


def split_archive(stream: BinaryIO, section_bytes: int) -> Iterator[dict]:
    """Split an archive at frame boundaries into sections that ``decode_archive`` can read independently.

    Frames are traversed using their length fields, without decompression. Scanning for the magic number instead
    would mistake an archive nested in a payload for records. Everything after a corrupt length field stays in the
    last section.
    """
    section = {"start": 0, "dictionary_at": None}
    dictionary_at = None
    with suppress(WarcError, zstandard.ZstdError):
        while True:
            offset, magic = stream.tell(), _read_frame(stream)[0]
            if offset - section["start"] >= section_bytes:
                yield section | {"end": offset}
                section = {"start": offset, "dictionary_at": dictionary_at}
            if magic == DICTIONARY_MAGIC:
                dictionary_at = offset
    yield section | {"end": None}


def decode_archive(
    stream: BinaryIO,
    start: int = 0,
    end: int | None = None,
    dictionary_at: int | None = None,
) -> Iterator[dict]:
    """Yield each record's ``offset``, ``frame_bytes``, and either ``headers`` and ``payload`` or an ``error``.

    Reads the whole archive by default, holding one record in memory at a time. After corrupt data, decoding
    resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    end = end or stream.seek(0, SEEK_END)
    if dictionary_at is not None:
        stream.seek(dictionary_at)
        # A corrupt dictionary is reported by the section that contains it.
        with suppress(WarcError, zstandard.ZstdError):
            decompressor = _build_decompressor(_read_frame(stream)[1])
    stream.seek(start)
    while (offset := stream.tell()) < end:
        frame_end = None
        try:
            magic, frame = _read_frame(stream)
            frame_end = stream.tell()
            if magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(frame)
            if magic in SKIPPABLE_MAGICS:
                continue
            headers, payload = parse_record(_decompress(decompressor, frame))
            result = {"headers": headers, "payload": payload}
        except (WarcError, zstandard.ZstdError) as error:
            # Don't scan inside a frame that ends where the next one starts: its payload may be a nested archive.
            if frame_end is None or _seek_frame(stream, frame_end) != frame_end:
                _seek_frame(stream, offset + 1)
            result = {"error": str(error)}
        yield {"offset": offset, "frame_bytes": stream.tell() - offset, **result}


def _read_exact(stream: BinaryIO, n_bytes: int) -> bytes:
    if n_bytes > MAX_RECORD_BYTES or len(content := stream.read(n_bytes)) < n_bytes:
        raise WarcError("the frame is cut off")
    return content


def _read_frame(stream: BinaryIO) -> tuple[int, bytes]:
    """Read the next frame and return its magic number with its content (if skippable) or the whole frame.

    A compressed frame has no overall length field, so its end is found from the sizes in its block headers.
    """
    header = _read_exact(stream, 4)
    magic = int.from_bytes(header, "little")
    if magic in SKIPPABLE_MAGICS:
        return magic, _read_exact(
            stream, int.from_bytes(_read_exact(stream, 4), "little")
        )
    if magic != FRAME_MAGIC:
        raise WarcError("no Zstandard frame")
    header += _read_exact(stream, 1)
    frame = bytearray(
        header + _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    )
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        frame += _read_exact(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
    return magic, bytes(frame + _read_exact(stream, 4 * has_checksum))


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise WarcError("the record is larger than a row can be")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_data[:4], "little") == FRAME_MAGIC:
        dict_data = _decompress(zstandard.ZstdDecompressor(), dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _seek_frame(stream: BinaryIO, offset: int) -> int:
    """Seek to the first record or dictionary frame at or after ``offset``, or to EOF, and return the position."""
    while True:
        stream.seek(offset)
        window = stream.read(_SEARCH_BYTES + 3)
        match = _FRAME_START_PATTERN.search(window)
        if match or len(window) <= _SEARCH_BYTES:
            return stream.seek(offset + (match.start() if match else len(window)))
        offset += _SEARCH_BYTES
