"""Read and write Zstandard-compressed web archives (``.warc.zst``)."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import warc_format
from lendflow.llm.batches import (
    BATCH_BYTES,
    arrow_schema,
    map_batches,
    rebatch_by_size,
    to_record_batch,
)
from lendflow.llm.corpus import sanitize_text
from lendflow.llm.workspace import workspace
from lendflow.operators.components import with_min_node_per_key
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize
from lendflow.sinks.files import HadoopFileSystem

EXTENSION = ".warc.zst"
DICTIONARY_BYTES = 32 << 10
# Roll over to a new archive after this many page batches (about 1 MB each).
BATCHES_PER_ARCHIVE = 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, offset bigint, record_id string, record_type string, target_uri string, "
    "page_id bigint, refers_to_record string, payload_bytes bigint, payload_digest string, "
    "headers map<string, string>, payload binary, error string"
)
# Characters that are not percent-encoded in a URI.
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def read_archives(
    spark: SparkSession, path: str, with_content: bool = True, streamed: bool = False
) -> DataFrame:
    """Read the archives under ``path`` as one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the record block without any HTTP headers, and ``payload_digest`` is its SHA-256
    in hex. A revisit record has no payload and reports the original's size and digest as declared
    in its headers. If ``with_content`` is false, ``headers`` and ``payload`` are validated but
    returned as null.

    The version, required headers, lengths, frame checksums and digests are all validated. An
    invalid record yields a row with ``error`` set. Records are validated during decompression, so
    there is no size limit. An empty file or directory yields no rows.

    Each task reads a few files. By default, Spark loads each file into memory using its own
    credentials, which suits the output of ``write_archives``. For multi-gigabyte files, set
    ``streamed`` to stream them through PyArrow, which uses its own credentials instead.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    files = reader.load(path).select(
        "path", F.lit(None).cast("binary") if streamed else "content"
    )
    return map_batches(
        files,
        partial(_read_files, arrow_schema(RECORD_SCHEMA), with_content),
        RECORD_SCHEMA,
    )


def build_archive_index(
    spark: SparkSession, path: str, streamed: bool = False
) -> DataFrame:
    """Return validated record metadata, with each revisit's original page ID in ``refers_to``."""
    records = materialize(
        read_archives(spark, path, False, streamed).drop("headers", "payload")
    )
    originals = (
        records.filter("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min("page_id").alias("refers_to"))
    )
    has_reference = F.col("refers_to_record").isNotNull()
    revisits = skew_safe_join(
        records.filter(has_reference), originals, "refers_to_record", "left"
    )
    return records.filter(~has_reference).unionByName(
        revisits, allowMissingColumns=True
    )


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response and the others as revisits of it. A null ``html`` becomes an empty
    payload, a null ``url`` becomes ``about:blank``, and a page with a null ID is always a response.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces
    an empty directory.

    Each archive holds about 64 MB of pages and uses a compression dictionary trained on its first
    records. Files are committed by Spark's writer, so task retries do not duplicate output.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(spark, path)
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    duplicates = with_min_node_per_key(dedup_candidates, "page_id", ["digest"]).filter(
        "page_id > parent"
    )
    compress = partial(
        _compress_pages, f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    # The text writer preserves raw bytes but always appends a line separator, so use an empty
    # skippable frame as the separator.
    line_sep = warc_format.skippable_frame(warc_format.SKIPPABLE_MAGICS[0]).decode(
        "ascii"
    )
    fs.make_folder(path)
    with workspace(spark) as store, fs.staging(path) as staging_dir:
        records = payloads.join(
            store(duplicates.distinct()), ["page_id", "digest"], "left"
        )
        frames = map_batches(records, compress, "frames binary").select(
            F.col("frames").cast("string")
        )
        writer = frames.write.option("maxRecordsPerFile", BATCHES_PER_ARCHIVE)
        writer.text(staging_dir, compression="none", lineSep=line_sep)
        for index, part_file in enumerate(fs.find(staging_dir, "part-*")):
            fs.move(
                f"{staging_dir}/{part_file}", f"{path}/pages-{index:05d}{EXTENSION}"
            )


def _read_files(
    schema: pa.Schema, with_content: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path, content in chain.from_iterable(
        zip(*b.columns, strict=True) for b in batches
    ):
        path = path.as_py()
        with _open(path, content.as_py()) as stream:
            for record in warc_format.read_records(stream, with_content):
                rows.append(_record_to_row(path, record, with_content))
                n_bytes += len(record.payload or b"") + 512
                if n_bytes >= BATCH_BYTES:
                    yield to_record_batch(list(zip(*rows, strict=True)), schema)
                    rows, n_bytes = [], 0
    if rows:
        yield to_record_batch(list(zip(*rows, strict=True)), schema)


def _open(path: str, content: bytes | None) -> io.BufferedIOBase:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    )
    return io.BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES)


def _record_to_row(path: str, record: warc_format.Record, with_content: bool) -> tuple:
    offset, headers, http_head, payload, size, digest, error = record
    if error is None and headers["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length: *([0-9]{1,18})\r?$", http_head
        )
        declared_digest = warc_format.parse_digest(
            headers.get("warc-payload-digest", "")
        )
        payload = None
        size = length_match and int(length_match[1])
        digest = (
            declared_digest[1]
            if declared_digest and declared_digest[0] == "sha256"
            else None
        )
    header_names = ("warc-record-id", "warc-type", "warc-target-uri")
    content = (list(headers.items()), payload) if with_content else (None, None)
    reference_ids = _parse_page_id(headers.get("page-id", "")), headers.get(
        "warc-refers-to"
    )
    return (
        path,
        offset,
        *map(headers.get, header_names),
        *reference_ids,
        size,
        digest,
        *content,
        error,
    )


def _parse_page_id(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _compress_pages(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(
        rebatch_by_size(batches, "payload", BATCH_BYTES)
    ):
        records = [_format_page_record(date, **page) for page in batch.to_pylist()]
        dictionary_frame = b""
        if batch_index % BATCHES_PER_ARCHIVE == 0:
            dictionary = _train_dictionary(records)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary:
                compressed_dictionary = zstandard.compress(dictionary.as_bytes())
                dictionary_frame = warc_format.skippable_frame(
                    warc_format.DICTIONARY_MAGIC, compressed_dictionary
                )
        yield pa.record_batch(
            {"frames": [dictionary_frame + b"".join(map(compressor.compress, records))]}
        )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on ``records``, or return None if there are too few."""
    samples = [record[:BATCH_BYTES] for record in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    parent: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if parent is not None:
        payload = b""
        headers["WARC-Type"] = "revisit"
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(parent),
        }
    response = warc_format.format_message("HTTP/1.1 200 OK", http_headers, payload)
    return warc_format.format_record(headers, response)
