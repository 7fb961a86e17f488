"""Tests for source readers and the live load. The database is Derby embedded in the Spark process, not a server."""

import json
from datetime import date, timedelta
from unittest.mock import MagicMock
from uuid import UUID, uuid4

import pytest

from floodmark.cli import main
from floodmark.settings import read_sources
from floodmark.sources.document_store import DocumentStore
from floodmark.sources.json_lines import read_json_lines
from tests.support import at, frame, tuples

NOW = at("2024-01-01T00:00:00.123456")
TICK = timedelta(microseconds=1)


def test_read_json_lines_preserves_order_across_files_and_splits(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    lines = ["", *(json.dumps({"n": n}) for n in range(400))]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:100]))
    (tmp_path / "b.jsonl").write_text("\n".join(lines[100:]) + "\n")
    assert [
        row.doc
        for row in read_json_lines(spark, str(tmp_path)).sort("line_id").collect()
    ] == lines


def test_document_store_pushes_down_watermark_filter(spark):
    session, reader = MagicMock(), MagicMock()
    session.read.format.return_value = reader
    for method in (reader.options, reader.option, reader.schema):
        method.return_value = reader
    reader.load.return_value = frame(spark, "doc string", ["{}"])

    lines_df = DocumentStore({"collection": "users"}).read(session, "changed", NOW)
    assert tuples(lines_df, "line_id", "doc") == [(0, "{}")]
    reader.options.assert_called_once_with(collection="users")
    condition = json.loads(reader.option.call_args.args[1])[0]["$match"]["changed"]
    assert condition == {"$not": {"$lte": {"$date": {"$numberLong": "1704067200123"}}}}


def test_settings_resolve_secrets_from_environment(tmp_path, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SECRET", "not-a-real-password")
    config_path = tmp_path / "sources.toml"
    config_path.write_text(
        '[database]\nurl = "jdbc:x"\noptions = { password = "${SECRET}", fetchsize = 5 }\n'
        '[users.options]\n"connection.uri" = "${SECRET}"\n'
    )
    sources = read_sources(str(config_path))
    assert sources.database.options == {
        "password": "not-a-real-password",
        "fetchsize": "5",
    }
    assert sources.users == DocumentStore({"connection.uri": "not-a-real-password"})
    assert "not-a-real-password" not in repr(sources)


def test_cli_distinguishes_missing_marts_from_failed_checks(warehouse, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["check", warehouse.path])
    assert "There is no table" in capsys.readouterr().err
