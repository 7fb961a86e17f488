"""Read and write dictionary-compressed WARC archives of web pages.

The layout follows "Zstandard Compression for WARC Files 1.0". An archive starts with a skippable
frame containing its dictionary, and each record is a separate frame, which allows random access
by offset. Archives are written with Spark's built-in writer, so its commit protocol applies on
any file system and task retries do not leave duplicate files.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from floodmark.llm.arrays import to_record_batches
from floodmark.llm.frames import (
    NumberedRows,
    hash_bucket,
    assign_row_ids,
    apply_corpus_settings,
)
from floodmark.operators.keyed import join_dimension
from floodmark.storage.files import Folder

# Magic numbers for Zstandard skippable frames and for the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"

_SUFFIX = ".warc.zst"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_DICTIONARY_BYTES = 112 << 10
_SAMPLE_BYTES = 16 << 10
_READ_CHUNK_BYTES = 8 << 10

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    sample_records: int = 1000,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html) to ``folder``, which must not exist.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the lowest
    page_id becomes a response record, and the rest become revisit records with no payload. The
    dictionary is trained on at most ``sample_records`` records. Output rolls over to a new archive
    once the current one reaches ``archive_bytes``.

    Null html and url values are treated as empty, and URL characters that are not valid in a header
    are percent-encoded. Null IDs sort last, and for duplicate rows the first becomes the response.
    Other columns are ignored. Empty input produces no archives.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payload_cols = {
        "payload": payload,
        "digest": F.unhex(F.sha2(payload, 256)),
        "size": F.length(payload),
    }
    numbered_pages = assign_row_ids(
        pages_df.withColumns(payload_cols).select(
            F.col("page_id").cast("long"), "url", *payload_cols
        ),
        "pages",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_record = partial(_build_page_record, date=date, namespace=uuid.uuid4())
    dictionary = _train_dictionary(numbered_pages, build_record, sample_records)

    records_df = numbered_pages.attach(
        _find_revisits(numbered_pages.rows, least_revisit_bytes)
    ).drop("digest", "size")
    archives_df = records_df.mapInArrow(
        partial(
            _archives,
            record=build_record,
            date=date,
            dictionary=dictionary,
            level=level,
            limit=archive_bytes,
        ),
        "archive binary",
    )
    # The text writer emits each value's bytes unchanged. Use an empty skippable frame as the line separator.
    archives_df.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(
        folder,
        compression="none",
        lineSep=struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC_RANGE[0], 0).decode(),
    )
    output_dir = Folder(pages_df.sparkSession, folder)
    for name, size in output_dir.files().items():
        if size:
            output_dir.rename(name, name.removesuffix(".txt") + _SUFFIX)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the archives in ``folder``, using ``RECORD_SCHEMA``.

    Each task reads one archive at a time. A corrupt frame or a response with a payload digest
    mismatch fails the job. Revisit records include the payload size and digest, but no payload.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(len(RECORD_SCHEMA) - 1)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _iter_archive_rows(path.as_py(), memoryview(content.as_buffer()))
                yield from to_record_batches(
                    (row[: len(schema)] for row in rows), schema, size=512
                )

    return (
        apply_corpus_settings(files_df)
        .select("path", "content")
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the row ID and ``original`` page of each revisit. Shuffles digests rather than payloads."""
    pages_df = pages_df.where(F.col("size") >= min_bytes)
    original = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "row", "url")
    ).alias("original")
    originals_df = (
        pages_df.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates_df = join_dimension(
        pages_df.select("row", "digest"), originals_df, "digest", how="inner"
    )
    return duplicates_df.where(F.col("row") != F.col("original.row")).select(
        "row", "original"
    )


def _train_dictionary(pages: NumberedRows, record: partial, limit: int) -> bytes:
    """Train a compression dictionary on up to ``limit`` records. Return empty bytes if there are too few."""
    sampled_df = pages.rows.where(hash_bucket(max(1, pages.count // limit), "row") == 0)
    truncated_cols = (
        F.substring(name, 1, _SAMPLE_BYTES).alias(name) for name in ("url", "payload")
    )
    truncated_df = sampled_df.select("row", "page_id", *truncated_cols)
    samples = [
        record(page)
        for page in truncated_df.orderBy(F.hash("row"))
        .limit(limit)
        .toArrow()
        .to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_page_record(page: dict, date: str, namespace: uuid.UUID) -> bytes:
    def make_record_id(page_row: dict) -> str:
        return f"<{uuid.uuid5(namespace, str(page_row['row'])).urn}>"

    payload = page["payload"]
    original = page.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"] or "", _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return _build_record(
        headers, http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    )


def _build_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: floodmark\r\nformat: WARC File Format 1.1\r\n"
    )


def _archives(
    batches: Iterator[pa.RecordBatch],
    record: partial,
    date: str,
    dictionary: bytes,
    level: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    dict_frame = (
        struct.pack(_FRAME_HEADER, _DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
        if dictionary
        else b""
    )
    archive = bytearray()
    for page in (page for batch in batches for page in batch.to_pylist()):
        archive = archive or bytearray(
            dict_frame + compress(_build_warcinfo_record(date))
        )
        archive += compress(record(page))
        if len(archive) >= limit:
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})
            archive = bytearray()
    if archive:
        yield pa.record_batch({"archive": pa.array([archive], pa.binary())})


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start, (magic, size) = offset, struct.unpack_from(
            _FRAME_HEADER, archive, offset
        )
        if magic in _SKIPPABLE_MAGIC_RANGE:
            offset += struct.calcsize(_FRAME_HEADER) + size
            if magic == _DICTIONARY_FRAME_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = (
                        zstandard.ZstdDecompressor()
                        .decompressobj()
                        .decompress(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if offset >= len(archive):
                raise ValueError(
                    f"The archive ends inside the record at offset {start}"
                )
            parts.append(
                frame_decoder.decompress(
                    chunk := archive[offset : offset + _READ_CHUNK_BYTES]
                )
            )
            offset += len(chunk)
        offset -= len(frame_decoder.unused_data)
        yield start, offset - start, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _iter_archive_rows(path: str, archive: memoryview) -> Iterator[tuple]:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    for offset, length, record in _iter_frames(archive):
        headers, block = _split_headers(record)
        if (record_type := headers["warc-type"]) not in ("response", "revisit"):
            continue
        http_headers, payload = _split_headers(block[: int(headers["content-length"])])
        algorithm, _, expected_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        if record_type == "revisit":
            size = parse_int(http_headers.get("content-length"))
            digest = expected_digest
            payload = None
        else:
            size, digest = len(payload), _digest(payload)
            if algorithm == "sha1" and expected_digest != digest:
                raise ValueError(
                    f"The payload at offset {offset} of {path} does not match its digest"
                )
        yield (
            *(path, offset, length, record_type, headers["warc-record-id"]),
            *(
                parse_int(headers.get("page-id")),
                headers.get("warc-target-uri"),
                size,
                digest,
            ),
            *(
                parse_int(headers.get("refers-to-page-id")),
                headers.get("warc-refers-to"),
                payload,
            ),
        )
