"""Zstandard archives. The pages and the damaged records are made up for the tests."""

import hashlib
import io
from collections import Counter
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from homelake.llm.queries import PAGES, archived_pages
from homelake.llm.warc import index_records, read_archives, write_archives
from homelake.llm.warc_format import (
    compress_archive,
    decode_archive,
    format_record,
    split_archive,
)
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import prose, with_conflicting_columns

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"hello")
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")


def frame(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def decode_payloads_or_errors(archive: bytes) -> list:
    return [
        record.get("error") or record["payload"]
        for record in decode_archive(io.BytesIO(archive))
    ]


def get_size_and_sha1(html: str | None) -> tuple[int, str]:
    return len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest()


@pytest.mark.parametrize("pack", [bytes, frame])
def test_reads_dictionary_from_leading_frame(pack):
    payloads = [prose(k).encode() for k in range(200)] + [
        b"a" * 400_000,
        Random(1).randbytes(300_000),
    ]
    records = [format_record(HEADERS, payload) for payload in payloads]
    dictionary = zstandard.train_dictionary(4096, records[:200])
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = b"".join(map(compressor.compress, records))
    dict_bytes = pack(dictionary.as_bytes())
    extension_frame = bytes.fromhex("502a4d18 01000000 ff")
    assert (
        decode_payloads_or_errors(
            DICTIONARY_FRAME
            + len(dict_bytes).to_bytes(4, "little")
            + dict_bytes
            + extension_frame
            + frames
        )
        == payloads
    )
    assert all(isinstance(result, str) for result in decode_payloads_or_errors(frames))


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (frame(RECORD.replace(b"WARC/1.1", b"WARC/9")), "unknown version"),
        (frame(RECORD.replace(b"WARC-Date", b"Other")), "missing headers: warc-date"),
        (frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "malformed header"),
        (frame(RECORD.replace(b"Length: 5", b"Length: 4")), "one record of length 4"),
        (frame(RECORD[:-2]), "one record"),
        (frame(RECORD * 2), "one record"),
        (frame(RECORD.replace(b"hello", b"jello")), "wrong warc-block-digest"),
        (
            frame(format_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"")),
            "wrong warc-payload-digest",
        ),
        (frame(RECORD)[:-4] + bytes(4), "checksum"),
        (frame(RECORD)[:40], "decompression error"),
        (b"rubbish" * 20_000, "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, error, after = decode_payloads_or_errors(
        frame(RECORD) + damaged + frame(RECORD)
    )
    assert before == after == b"hello" and complaint in error


def test_truncation_at_any_offset_is_reported():
    for length in range(1, len(frame(RECORD))):
        assert list(
            map(type, decode_payloads_or_errors(frame(RECORD) + frame(RECORD)[:length]))
        ) == [bytes, str]


def test_edge_case_pages_round_trip(spark, out):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n" + "😀" * 3_000_000
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", large),
        (3, None, large),
        (3, None, large),
        (None, "", large),
    ]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", huge),
    ]
    write_archives(
        with_conflicting_columns(create_local_df(spark, rows, PAGES.schema)), out
    )
    index_df = index_records(read_archives(spark, out))
    expected = [
        (
            page_id,
            *get_size_and_sha1(html),
            *(("revisit", 3) if html == large and page_id != 3 else ("response", None)),
        )
        for page_id, _, html in rows
    ]
    actual = values(
        index_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert Counter(actual) == Counter(expected)
    assert set(values(index_df, "url")) == {
        "http://a.example/%0D%0AWARC-Type:%20x",
        "about:blank",
        "u",
    }
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, rows, PAGES.schema), out)


def test_empty_input_produces_no_records(spark, out):
    assert write_archives(create_local_df(spark, [], PAGES.schema), out).collect() == []
    assert index_records(read_archives(spark, out)).collect() == []


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    orphan_revisit = format_record(
        {**HEADERS, "WARC-Type": "revisit", "WARC-Refers-To": "<urn:example:2>"}, b""
    )
    (tmp_path / "crawl.warc.zst").write_bytes(frame(orphan_revisit) + b"rubbish")
    with pytest.raises(PythonException, match="crawl.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()
    records = read_archives(spark, str(tmp_path), strict=False)
    assert values(records, "error") == [None, "no Zstandard frame"]
    assert values(index_records(records), "record_type", "payload_bytes") == [
        ("revisit", None)
    ]


def test_realistic_pages_round_trip_with_dictionary_compression(spark, data_dir, out):
    expected = sorted(
        (row.page_id, *get_size_and_sha1(row.html))
        for row in PAGES.read(spark, data_dir).collect()
    )
    assert (
        values(
            archived_pages(spark, data_dir, out),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
    assert {path.read_bytes()[:4] for path in Path(out).iterdir()} == {DICTIONARY_FRAME}


def build_concatenated_archives() -> bytes:
    """Concatenate two archives, each with its own dictionary, around a record whose payload embeds an archive."""
    noise = Random(2).randbytes(20_000)
    nested = frame(format_record(HEADERS, noise + frame(RECORD) + noise[::-1]))
    assert frame(RECORD) in nested
    records = [format_record(HEADERS, prose(k).encode()) for k in range(200)]
    return b"".join(
        [
            *compress_archive(records[:100], 3),
            nested,
            *compress_archive(records[100:], 3),
        ]
    )


@pytest.mark.parametrize("section_bytes", [1, 3000])
def test_decoding_by_section_matches_full_decode_even_when_corrupt(section_bytes):
    intact = build_concatenated_archives()
    rng = Random(4)
    offsets = [0, 5, 20, *rng.sample(range(len(intact)), 40)]
    for archive in [
        intact,
        intact[:-7],
        *(intact[:k] + b"\xff\x00" + intact[k + 2 :] for k in offsets),
    ]:
        stream = io.BytesIO(archive)
        sections = list(split_archive(stream, section_bytes))
        section_records = [
            record
            for section in sections
            for record in decode_archive(stream, **section)
        ]
        assert section_records == list(decode_archive(stream))


def test_large_archive_is_decoded_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "large.warc.zst").write_bytes(build_concatenated_archives())
    (tmp_path / "small.warc.zst").write_bytes(frame(RECORD))
    (tmp_path / "empty.warc.zst").touch()
    unsplit_df = read_archives(spark, str(tmp_path))
    split_df = read_archives(spark, str(tmp_path), section_bytes=10_000)
    assert values(split_df, "archive", "offset", "payload") == values(
        unsplit_df, "archive", "offset", "payload"
    )
    stream = io.BytesIO(build_concatenated_archives())
    section_counts = [
        len(list(decode_archive(stream, **section)))
        for section in list(split_archive(stream, 10_000))
    ]
    partition_counts = Counter(
        values(
            split_df.filter("archive = 'large.warc.zst'").selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert (
        sorted(partition_counts.values()) == sorted(filter(None, section_counts))
        and len(partition_counts) > 2
        and split_df.count() == 202
    )


def test_corruption_recovery_skips_embedded_archive_and_finds_next_dictionary():
    intact = build_concatenated_archives()
    corruption_offset = intact.index(frame(RECORD)) - 100
    decoded = decode_payloads_or_errors(
        intact[:corruption_offset] + bytes(8) + intact[corruption_offset + 8 :]
    )
    assert "checksum" in decoded.pop(100) and decoded == [
        prose(k).encode() for k in range(200)
    ]
    assert decode_payloads_or_errors(b"rubbish" + intact) == [
        "no Zstandard frame",
        *decode_payloads_or_errors(intact),
    ]
