from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from fundlake.operators.frames import from_rows
from fundlake.storage import files
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import TOMBSTONE_COLUMN, Table
from tests.support import collect_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def create_numbers_df(spark, *values):
    return from_rows(spark, zip(values), "number int")


def content(df):
    return [number for (number,) in collect_values(df)]


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwriting_table_from_itself_preserves_previous_snapshot(spark, table):
    snapshot_df = table.overwrite(create_numbers_df(spark, 1, 2))
    table.overwrite(snapshot_df.selectExpr("number * 10 AS number"))
    assert content(table.read()) == [10, 20]
    assert content(spark.read.parquet(*table.locations())) == [10, 20]
    assert content(snapshot_df) == [1, 2]
    assert content(spark.read.parquet(*table.superseded_folders())) == [1, 2]


def test_failed_write_preserves_existing_rows(spark, table):
    table.overwrite(create_numbers_df(spark, 1))
    failing_df = spark.range(100).selectExpr(
        "int(if(id = 99, raise_error('lost'), id)) AS number"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert content(table.read()) == [1]


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id, value in [(2, 20), (1, 10), (2, 99)]:
        table.append(create_numbers_df(spark, value), batch_id)
    assert content(table.read()) == [10, 20]
    assert content(table.written_since(1)) == [10]


def test_append_upserts_and_deletes_by_key_across_compactions(
    spark, table, monkeypatch
):
    monkeypatch.setattr("fundlake.storage.table._LAYERS_PER_FOLD", 2)
    schema = f"key int, batch int, {TOMBSTONE_COLUMN} boolean"
    table.create(
        from_rows(spark, [], schema).drop(TOMBSTONE_COLUMN).schema,
        "nvl(key % 2, 0)",
        ["key"],
    )
    expected = {}
    for batch_id in range(11):
        rows = [
            (batch_id % 5, batch_id, False),
            (None, batch_id, False),
            ((batch_id + 3) % 5, batch_id, True),
        ]
        table.append(from_rows(spark, rows, schema), batch_id)
        expected |= {
            key: None if is_deleted else batch_id for key, _, is_deleted in rows
        }
        assert dict(collect_values(table.read())) == {
            k: v for k, v in expected.items() if v is not None
        }
    assert [layer.folds for layer in table.state().folders["0"]] == [3, 1, 0]
    assert table.state().batches == [[0, 10]]
    assert collect_values(table.written_since(11)) == [(None, 10), (0, 10), (3, 10)]


def test_last_commit_lookup_avoids_listing_and_limits_existence_checks(
    spark, table, monkeypatch
):
    for count in range(200):
        table.note(count=count)
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "matching")
    reopened = Table(spark, table.location)
    assert reopened.tags() == {"count": 199} and exists_spy.call_count < 40
    exists_spy.reset_mock()
    assert reopened.tags() == {"count": 199} and exists_spy.call_count == 1


def test_replace_partitions_clears_and_adds_partitions_without_rewriting_others(
    spark, table
):
    table.create(create_numbers_df(spark).schema, "number div 10")
    assert content(table.read()) == []
    table.replace_partitions((), create_numbers_df(spark, 1, 11, 21))
    original_layers = table.last_commit().folders["0"]

    table.replace_partitions({"1", "2"}, create_numbers_df(spark, 12, 31))

    assert content(table.read()) == [1, 12, 31]
    assert table.last_commit().folders["0"] == original_layers


def test_rows_outside_replaced_partitions_are_rejected(spark, table):
    table.create(create_numbers_df(spark).schema, "number div 10").replace_partitions(
        (), create_numbers_df(spark, 1)
    )
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions({"1"}, create_numbers_df(spark, 2))
    assert content(table.read()) == [1]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = str(tmp_path / "note.json")
    files.create_text(spark, location, "ação")
    with pytest.raises(FileExistsError):
        files.create_text(spark, location, "other")
    assert files.read_text(spark, location) == "ação"


def test_scratch_cleans_up_only_its_own_directory(spark):
    other_df = Scratch(spark).materialize(create_numbers_df(spark, 1))
    with Scratch(spark) as scratch:
        assert content(scratch.materialize(create_numbers_df(spark, 2))) == [2]
        scratch_dir = Path(scratch.folder.removeprefix("file:"))
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert content(other_df) == [1]


def test_scratch_requires_shared_directory_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(mock_spark)
