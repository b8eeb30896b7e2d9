from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.support import row_multiset
from tripmart.errors import TableMissing
from tripmart.operators.relational import create_literal_df
from tripmart.sources import scratch
from tripmart.sources.table import Table

SCHEMA = {"part": "string", "n": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture(params=[None, "part"])
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "odd [name]"), SCHEMA, request.param)


def test_missing_table_raises_or_reads_as_empty(table):
    assert not table.exists()
    assert table.read_or_empty().dtypes == list(SCHEMA.items())
    with pytest.raises(TableMissing):
        table.read()


def test_append_accumulates_and_replace_overwrites(table, rows):
    table.append(rows(("01", 1)))
    assert row_multiset(table.append(rows(("01", 1), ("b", 2)))) == {
        ("01", 1): 1,
        ("b", 2): 1,
    }
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("n = 2"))
    assert row_multiset(table.read()) == {("b", 2): 1}
    assert row_multiset(snapshot_df) == {("01", 1): 2, ("b", 2): 1}


def test_cleanup_deletes_only_own_fully_superseded_directories(spark, tmp_path, rows):
    Table(spark, str(tmp_path), SCHEMA, "part").replace(rows(("old", 0)))
    table = Table(spark, str(tmp_path), SCHEMA, "part")
    table.replace(rows(("a", 1)))
    for updates in ([("a", 2), ("b", 2)], [("a", 3)], [("a", 4)]):
        table.replace_partitions(rows(*updates))
    table.discard_own_superseded()
    assert sorted(int(path.name[6:15]) for path in tmp_path.iterdir()) == [1, 2, 3, 5]
    assert set(row_multiset(table.read())) == {("a", 4), ("b", 2)}


def test_replace_with_no_rows_leaves_empty_table(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows())
    assert table.exists() and table.read().collect() == []


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = table.read().withColumn("n", raise_error("stopped midway"))
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert row_multiset(table.read()) == {("a", 1): 1}
    table.append(rows(("a", 2)))
    assert row_multiset(table.read(), "n") == {1: 1, 2: 1}


def test_append_with_same_token_is_idempotent(table, rows):
    for token in ("batch0", "batch0", "batch1"):
        table.append(rows(("a", 1)), token)
    assert row_multiset(table.read()) == {("a", 1): 2}


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, "part")
    table.replace(rows(("a", 1), ("b", 2)))
    table.append(rows(("a", 3)))
    table.replace_partitions(rows(("a", 4), ("c/d", 5)))
    assert table.merge(
        rows(("c/d", 6)), lambda existing, incoming: existing.union(incoming)
    )
    assert set(row_multiset(table.read())) == {
        ("a", 4),
        ("b", 2),
        ("c/d", 5),
        ("c/d", 6),
    }


def test_replace_overwrites_undeclared_schema(spark, tmp_path, rows):
    Table(spark, str(tmp_path)).replace(rows(("a", 1)))
    Table(spark, str(tmp_path)).replace(spark.range(1))
    assert Table(spark, str(tmp_path)).read().columns == ["id"]


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        path.startswith(shared_uri)
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_staging_cleans_up_only_its_own_directory(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    with scratch.staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
