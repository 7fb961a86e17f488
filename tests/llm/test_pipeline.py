import pytest

import corpus_pipeline
from floodmark.llm.lexicon import resolve_vocabulary_path
from floodmark.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, gapless_sequences
from tests.llm.test_quality import LABELS_SCHEMA, example
from tests.support import frame, records, tuples


def write_tables(spark, data_dir, rows, labels):
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, LABELS_SCHEMA, *labels).write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    examples = dict(enumerate(map(example, range(400))))
    passage = prose(5000, 60)
    # The email address is synthetic test data.
    injected_texts = {
        1000: examples[152][0],
        1001: mutate_text(examples[153][0], 0, 1)
        .replace("edit", "")
        .translate(dict.fromkeys(range(48, 58), "a")),
        1002: f"{prose(5001)} {passage}",
        1003: f"{passage} {prose(5002)}",
        1004: f"{prose(5003, 200)} jo@example.org",
    }
    texts = {doc_id: text for doc_id, (text, _) in examples.items()} | injected_texts
    clean_ids = {doc_id for doc_id, (_, label) in examples.items() if label}
    rows = [*texts.items(), (2, texts[2]), *((None, text) for text in EDGE_CASE_TEXTS)]
    docs_df = source_df = write_tables(
        spark, tmp_path, rows, [(key, label) for key, (_, label) in examples.items()]
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == source_df.dtypes
        outputs[name] = dict(
            tuples(docs_df.where("doc_id IS NOT NULL"), "doc_id", "text")
        )

    assert outputs["quality"].keys() == clean_ids | injected_texts.keys()
    assert (
        outputs["near_duplicates"].keys()
        == outputs["personal_data"].keys()
        == clean_ids | {1002, 1003, 1004}
    )
    assert {
        key for key, text in outputs["repeated_passages"].items() if text != texts[key]
    } == {1002, 1003}
    assert {
        key for key, text in outputs["personal_data"].items() if text != texts[key]
    } == {1002, 1003, 1004}
    assert outputs["personal_data"][1002] == f"{prose(5001)} " and outputs[
        "personal_data"
    ][1004].endswith(" [EMAIL]")

    pieces = records(corpus_pipeline.run(spark, str(tmp_path)))
    expected = expected_pieces(
        tuples(docs_df, "doc_id", "text"),
        resolve_vocabulary_path(PACKING_TOKENIZER),
        4096,
    )
    assert sorted(piece["ids"] for piece in pieces) == sorted(
        piece[4] for piece in expected.elements()
    )
    assert gapless_sequences(pieces, 4096)


@pytest.mark.parametrize(
    "rows, pieces", [([], 0), ([(None, None), (1, ""), (2, "twice"), (2, "twice")], 3)]
)
def test_handles_missing_labels_and_text(spark, tmp_path, rows, pieces):
    write_tables(spark, tmp_path, rows, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces
