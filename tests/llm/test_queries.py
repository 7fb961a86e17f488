import hashlib
import html
import re
import runpy
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from floodmark.llm import queries, statements
from floodmark.llm.lexicon import resolve_vocabulary_path
from tests.llm.test_neighbour_graph import brute_force_neighbours
from tests.llm.test_packing import expected_pieces
from tests.support import assert_matches_sql, data_dir, records, tuples


def table(name, *columns, scale="sf0.01"):
    rows = pq.read_table(
        f"{data_dir(scale)}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "run, sql",
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["near_duplicates", "archived_pages", "nearest_embeddings"],
)
def test_queries_match_reference_sql(spark, run, sql):
    assert_matches_sql(run(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)


def test_packed_pieces_use_minimum_number_of_sequences(spark):
    pieces = tuples(queries.packed_pieces(spark, data_dir("sf0.01")))
    expected = expected_pieces(
        table("documents", "doc_id", "text"),
        resolve_vocabulary_path(queries.PACKING_TOKENIZER),
        4096,
    )
    assert [piece[:5] for piece in pieces] == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len({piece[5] for piece in pieces}) == -(
        -sum(piece[3] for piece in pieces) // 4096
    )


def test_embedding_duplicates(spark):
    actual = tuples(queries.embedding_duplicates(spark, data_dir("sf0.1")))
    assert Counter(actual) == brute_force_neighbours(
        table("embeddings", "vec_id", "embedding", "label", scale="sf0.1")
    )


def test_repeated_passages(spark):
    texts = {
        doc_id: text.encode()
        for doc_id, text in table("documents", "doc_id", "text", scale="sf0.001")
    }
    window_counts = Counter(
        text[offset : offset + 200]
        for text in texts.values()
        for offset in range(len(text) - 199)
    )
    for doc_id, *actual in tuples(
        queries.repeated_passages(spark, data_dir("sf0.001"))
    ):
        text = texts.pop(doc_id)
        repeat_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - 199):
            repeat_mask[offset : offset + 200] |= (
                window_counts[text[offset : offset + 200]] > 1
            )
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask]
        assert actual == [
            len(text),
            repeat_mask.sum(),
            (np.diff(repeat_mask, prepend=False) & repeat_mask).sum(),
            sha256(retained_bytes),
        ]
    assert not texts


def test_page_texts_extracts_article_text(spark):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    actual = tuples(queries.page_texts(spark, data_dir("sf0.1")), "page_id", "text")
    assert actual == sorted(
        (page_id, extract_article_text(page))
        for page_id, page in table("pages", "page_id", "html", scale="sf0.1")
    )


def test_byte_bpe_round_trip_preserves_text(spark):
    actual = tuples(
        queries.byte_bpe_round_trip(spark, data_dir("sf0.01")),
        "doc_id",
        "decoded_sha256",
    )
    assert actual == sorted(
        (doc_id, sha256(text.encode()))
        for doc_id, text in table("documents", "doc_id", "text")
    )


def test_quality_scores_predict_holdout_labels(spark):
    labels = dict(table("labels", "doc_id", "quality", scale="sf0.1"))
    scores = records(queries.quality_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scores
    )
    holdout_rows = [
        row for row in scores if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in holdout_rows])
        > 0.94
    )


def test_query_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["floodmark.llm", "page_texts", data_dir("sf0.001"), f"{tmp_path}/texts"],
    )
    runpy.run_module("floodmark.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        table("pages", "page_id", scale="sf0.001")
    )
