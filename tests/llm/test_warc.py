import base64
import hashlib
import io
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from floodmark.llm import warc
from floodmark.llm.warc import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import frame, records, tuples

SCHEMA = "page_id long, url string, html string"
HTML = [
    f"<html><body><nav>Home About Contact</nav><p>{prose(seed)}</p></body></html>"
    for seed in range(300)
]
# The last payload mimics a WARC record boundary.
PAYLOADS = [
    *HTML,
    *EDGE_CASE_TEXTS,
    prose(0, 200_000),
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
]
PAGES = [
    (page_id, f"https://example.org/{page_id}", html)
    for page_id, html in enumerate(PAYLOADS + [HTML[5]] * 150)
]
PAGES += [
    PAGES[7],
    (None, None, HTML[8]),
    (-1, "https://example.org/a b\r\nPage-ID: 9é", HTML[9]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = with_conflicting_columns(frame(spark, SCHEMA, *PAGES).repartition(3))
    write_archives(pages_df, str(archive_dir), archive_bytes=120_000)
    return archive_dir


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, folder):
    rows = records(read_archives(spark, str(folder)))
    responses = {
        row["record_id"]: row for row in rows if row["record_type"] == "response"
    }
    expected, first_page_ids = Counter(), {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            payload in first_page_ids,
            first_page_ids.get(payload),
            payload,
        ] += 1
        first_page_ids.setdefault(payload, page_id)
    assert expected == Counter(
        (
            *(row[name] for name in ("page_id", "payload_bytes", "payload_digest")),
            *(row["record_type"] == "revisit", row["refers_to"]),
            responses[row["refers_to_record"] or row["record_id"]]["payload"],
        )
        for row in rows
    )
    urls = {row["page_id"]: row["url"] for row in rows}
    assert (urls[None], urls[-1]) == (
        "",
        "https://example.org/a%20b%0D%0APage-ID:%209%C3%A9",
    )


def test_archive_starts_with_dictionary_and_records_decompress_independently(
    spark, folder
):
    rows = records(read_archives(spark, str(folder), payloads=False))
    assert len({row["archive"] for row in rows}) > 3
    bytes_with_dict = bytes_without_dict = 0
    for row in rows:
        data = (folder / Path(row["archive"]).name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        record = decompressor.decompress(
            data[row["offset"] :][: row["length"]], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        if row["payload_bytes"] < 10_000:
            bytes_with_dict = bytes_with_dict + row["length"]
            bytes_without_dict = bytes_without_dict + len(zstandard.compress(record))
    assert bytes_with_dict < 0.7 * bytes_without_dict
    decompressed_archive = decompressor.stream_reader(
        io.BytesIO(data), read_across_frames=True
    ).read()
    assert (
        decompressed_archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and record in decompressed_archive
    )


def test_retried_tasks_archive_each_page_exactly_once(spark, tmp_path, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    original_archives = warc._archives
    monkeypatch.setattr(
        warc,
        "_archives",
        lambda batches, **options: fail_first_attempt(
            original_archives(batches, **options)
        ),
    )
    pages_df = frame(spark, SCHEMA, *PAGES[:300]).repartition(3)
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
        str(tmp_path / "new"),
        archive_bytes=120_000,
    )
    assert tuples(read_archives(spark, str(tmp_path / "new")), "page_id") == [
        (page_id,) for page_id in range(300)
    ]


def test_reading_truncated_archive_raises(spark, folder, tmp_path):
    # Deliberately truncate the archive inside its last record.
    (tmp_path / "cut.warc.zst").write_bytes(
        next(folder.glob("*.warc.zst")).read_bytes()[:-20]
    )
    with pytest.raises(PythonException, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_writing_to_existing_directory_raises(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(frame(spark, SCHEMA, PAGES[0]), str(folder))


@pytest.mark.parametrize("count", [0, 2])
def test_small_input_needs_no_dictionary_and_small_duplicates_stay_responses(
    spark, tmp_path, count
):
    pages_df = frame(
        spark, SCHEMA, *[(page_id, "u", "tiny") for page_id in range(count)]
    )
    write_archives(pages_df, str(tmp_path / "new"), least_revisit_bytes=5)
    assert [
        row["payload"] for row in records(read_archives(spark, str(tmp_path / "new")))
    ] == [b"tiny"] * count
