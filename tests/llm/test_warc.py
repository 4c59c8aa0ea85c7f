"""Tests for WARC I/O using hand-built archives, deliberately corrupted records and round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import tracemalloc
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F

from lendflow.llm.reports import archived_pages
from lendflow.llm.warc import build_archive_index, read_archives, write_archives
from lendflow.llm.warc_format import MAX_HEAD_BYTES, read_records
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import generate_text, run_reference_sql

CAPTURE_TIME = datetime(2024, 5, 6, tzinfo=UTC)


def build_warc_record(block=b"hello"):
    digest = base64.b32encode(hashlib.sha1(block).digest())
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\n"
        b"WARC-Date: 2020-01-02T03:04:05Z\r\nNote: folded\r\n  line\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(block), block)


def build_zstd_frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def build_skippable_frame(nibble, content):
    return struct.pack("<II", 0x184D2A50 + nibble, len(content)) + content


def read(data):
    return list(read_records(io.BytesIO(data)))


def create_pages_df(spark, pages):
    return literal_table(spark, pages, "page_id bigint, url string, html string")


@pytest.mark.parametrize("wrap", [bytes, zstandard.compress])
def test_dictionary_is_loaded_from_the_leading_frame(wrap):
    rng = Random(1)
    blocks = [generate_text(rng, 50).encode() for _ in range(100)] + [
        b"",
        b"z" * 400_000,
    ]
    dictionary = zstandard.train_dictionary(
        2000, [build_warc_record(block) for block in blocks[:100]]
    )
    frames = [
        build_zstd_frame(build_warc_record(block), dict_data=dictionary)
        for block in blocks
    ]
    dictionary_frame = build_skippable_frame(13, wrap(dictionary.as_bytes()))
    records = read(dictionary_frame + build_skippable_frame(0, b"ignored").join(frames))
    assert [r.payload for r in records] == blocks
    assert (records[0].offset, records[0].headers["note"]) == (
        len(dictionary_frame),
        "folded line",
    )
    assert all(r.error for r in read(b"".join(frames)))


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            build_zstd_frame(build_warc_record().replace(b"WARC/1.0", b"WARC/9.9")),
            "version",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"WARC-Type", b"Other")),
            "missing header warc-type",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"Note", b"WARC-Type")),
            "repeated header",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"Note:", b"Note")),
            "malformed header",
        ),
        (
            build_zstd_frame(
                build_warc_record().replace(b"2020-01-02T", b"yesterday ")
            ),
            "warc-date",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"Length: 5", b"Length: -5")),
            "malformed content-length",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"Length: 5", b"Length: 4")),
            "does not end there",
        ),
        (
            build_zstd_frame(build_warc_record().replace(b"Length: 5", b"Length: 50")),
            "does not end there",
        ),
        (build_zstd_frame(build_warc_record() * 2), "does not end there"),
        (
            build_zstd_frame(build_warc_record().replace(b"hello", b"jello")),
            "digest does not match",
        ),
        (build_zstd_frame(build_warc_record().replace(b"folded", b"\xff")), "utf-8"),
        (build_zstd_frame(build_warc_record())[:-4] + b"0000", "checksum"),
        (build_zstd_frame(b"0" * (MAX_HEAD_BYTES + 1)), "over"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_and_adjacent_records_are_read(damaged, complaint):
    before, corrupt, after = read(
        build_zstd_frame(build_warc_record())
        + damaged
        + build_zstd_frame(build_warc_record())
    )
    assert complaint in corrupt.error
    assert (before.payload, corrupt.payload, after.payload) == (
        b"hello",
        None,
        b"hello",
    )


def test_truncation_and_byte_flips_cause_no_silent_corruption():
    frame = build_zstd_frame(build_warc_record(), write_content_size=False)
    assert [r.payload for r in read(frame)] == [b"hello"]
    for offset in range(1, len(frame)):
        assert [r.error for r in read(frame + frame[:offset])][1:] != [None]
        flipped = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        assert all(r.error or r.payload == b"hello" for r in read(flipped))


@pytest.mark.parametrize("streamed", [False, True])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, streamed):
    duplicate_html = "é" * 50
    injection_html = "\r\n\r\nWARC/1.1\r\n\x00" * 30_000
    pages = [
        *[
            (7, "http://a.example/x y\r\nWARC-Type: z", duplicate_html),
            (-2, None, duplicate_html),
            (9, "", duplicate_html),
        ],
        *[(3, "u", "s" * 99), (4, "u", "s" * 99), (5, "u", None), (5, "u", None)],
        *[(None, "u", duplicate_html), (6, "u", injection_html)],
    ]
    path = f"{tmp_path}/new archive"
    write_archives(
        create_pages_df(spark, pages).withColumn("digest", F.lit(1)), path, CAPTURE_TIME
    )
    records_df = read_archives(spark, path, streamed=streamed)
    assert rows(
        records_df, "page_id", "record_type", "payload_bytes", "payload", "error"
    ) == [
        *[
            (page_id, "response", 100, duplicate_html.encode(), None)
            for page_id in (None, -2)
        ],
        *[(page_id, "response", 99, b"s" * 99, None) for page_id in (3, 4)],
        *[(5, "response", 0, b"", None)] * 2,
        (6, "response", len(injection_html), injection_html.encode(), None),
        *[(page_id, "revisit", 100, None, None) for page_id in (7, 9)],
    ]
    revisits_df = build_archive_index(spark, path).filter("refers_to IS NOT NULL")
    assert rows(revisits_df, "page_id", "refers_to") == [(7, -2), (9, -2)]


def test_written_archives_are_readable_by_standard_zstd_decompressor(spark, tmp_path):
    rng = Random(2)
    pages_df = create_pages_df(
        spark, [(n, "u", generate_text(rng, 200)) for n in range(200)]
    ).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/out", CAPTURE_TIME)
    data = (tmp_path / "out" / "pages-00000.warc.zst").read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        data, read_across_frames=True
    )
    assert (magic, stream.read().count(b"WARC/1.1\r\n")) == (0x184D2A5D, 200)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/out", CAPTURE_TIME)


def test_large_record_is_validated_in_bounded_memory():
    chunk = b"page " * 200_000
    n_chunks = 300
    archive = io.BytesIO()
    header = (
        build_warc_record().partition(b"WARC-Block-Digest")[0]
        + b"Content-Length: 300000000\r\n\r\n"
    )
    digest = hashlib.sha256()
    with zstandard.ZstdCompressor().stream_writer(archive, closefd=False) as writer:
        writer.write(header)
        for _ in range(n_chunks):
            writer.write(chunk)
            digest.update(chunk)
        writer.write(b"\r\n\r\n")
    archive.seek(0)
    tracemalloc.start()
    (record,) = read_records(archive, with_payloads=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record[-3:] == (300_000_000, digest.hexdigest(), None)
    assert peak_bytes < 5_000_000


def test_deduplication_across_archives_matches_python_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendflow.llm.warc.BATCHES_PER_ARCHIVE", 2)
    monkeypatch.setattr("lendflow.llm.warc.BATCH_BYTES", 20_000)
    rng = Random(3)
    payloads = rng.choices(
        [generate_text(rng, rng.choice([5, 200])) for _ in range(150)], k=300
    )
    expected = []
    for page_id, html in enumerate(payloads):
        original_id = payloads.index(html) if len(html) >= 100 else page_id
        type_and_referent = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(html),
                hashlib.sha256(html.encode()).hexdigest(),
                *type_and_referent,
            )
        )
    pages_df = create_pages_df(
        spark, [(n, "u", html) for n, html in enumerate(payloads)]
    )
    write_archives(pages_df.coalesce(1), f"{tmp_path}/out", CAPTURE_TIME)
    index_df = build_archive_index(spark, f"{tmp_path}/out")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert rows(index_df, *columns) == expected
    assert index_df.select("file").distinct().count() > 3


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(create_pages_df(spark, []), f"{tmp_path}/out", CAPTURE_TIME)
    assert build_archive_index(spark, f"{tmp_path}/out").collect() == []


def test_report_matches_reference_sql(spark, sample):
    assert rows(archived_pages(spark, sample)) == run_reference_sql(
        sample, "archived_pages"
    )
