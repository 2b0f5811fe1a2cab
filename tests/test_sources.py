import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dialbook import scratch
from dialbook.sources.database import Database
from dialbook.sources.folders import glob_paths
from dialbook.sources.warehouse import Warehouse
from tests.helpers import to_multiset, create_df, write_tables


@pytest.fixture
def warehouse(spark, tmp_path, destination):
    return Warehouse(
        spark, write_tables(tmp_path, usuarios=[(1, "Ana"), (2, "Eva")]), destination
    )


def names(users_df):
    return to_multiset(users_df.select("id_usuario", "nombre"))


def collect_cells(csv_file):
    columns = (
        csv_file.cell(name).alias(f"c{index}")
        for index, name in enumerate(csv_file.header)
    )
    return to_multiset(csv_file.records.select("row_id", *columns))


def test_changes_apply_in_order_without_modifying_source(spark, warehouse):
    schema = "id_usuario bigint, nombre string"
    warehouse.append("usuarios", create_df(spark, schema, [(3, "Leo")]))
    warehouse.amend(
        "usuarios", create_df(spark, schema, [(1, "Ann"), (3, None)]), "second"
    )
    warehouse.amend("usuarios", create_df(spark, schema, [(1, "Anna"), (4, "Sol")]))
    expected = to_multiset([(1, "Anna"), (2, "Eva"), (3, None), (4, "Sol")])
    assert (
        names(warehouse.read("usuarios"))
        == names(warehouse.compact("usuarios"))
        == expected
    )
    assert warehouse.read("usuarios", before="second").count() == 3
    source_df = Warehouse(spark, warehouse.source).read("usuarios")
    assert names(source_df) == to_multiset([(1, "Ana"), (2, "Eva")])


def test_many_small_changes_do_not_rewrite_table(spark, warehouse):
    for i in range(40):
        warehouse.amend(
            "usuarios", spark.sql(f"SELECT 1L AS id_usuario, '{i}' AS nombre")
        )
    assert not list(Path(warehouse.destination).rglob("*.state.*"))
    users_df = warehouse.compact("usuarios")
    assert names(users_df) == to_multiset([(1, "39"), (2, "Eva")])
    assert (
        len({Path(file).parent for file in warehouse.read("usuarios").inputFiles()})
        == 1
    )


def test_small_upsert_does_not_rewrite_large_table(
    spark, warehouse, without_broadcasts
):
    large_df = spark.range(50_000).selectExpr(
        "id AS id_usuario", "md5(string(id)) AS nombre"
    )
    warehouse.replace("usuarios", large_df)
    warehouse.upsert(
        "usuarios", create_df(spark, "id_usuario bigint, nombre string", [(7, "Leo")])
    )
    assert len(list(Path(warehouse.destination).rglob("*.state.*"))) == 1
    assert names(warehouse.read("usuarios").filter("id_usuario = 7")) == to_multiset(
        [(7, "Leo")]
    )


def test_labelled_write_is_idempotent_and_atomic(warehouse):
    users_df = warehouse.read("usuarios")
    with pytest.raises(Exception, match="broken"):
        warehouse.append(
            "usuarios", users_df.filter(F.raise_error("broken").isNull()), "july"
        )
    assert not warehouse.has_written("usuarios", "july")
    for _ in range(2):
        warehouse.append("usuarios", users_df, "july")
    assert warehouse.read("usuarios").count() == 4


def test_ignores_files_from_interrupted_commit(spark, warehouse):
    uncommitted_path = f"{warehouse.folder('usuarios')}/00000001.state.july"
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(uncommitted_path)
    assert (
        warehouse.replace("usuarios", warehouse.read("usuarios"), "july").count() == 2
    )


@pytest.mark.parametrize("label", ["../up", "a.b", "*", ""])
def test_rejects_path_unsafe_labels(warehouse, label):
    with pytest.raises(ValueError, match="letters, digits"):
        warehouse.append("usuarios", warehouse.read("usuarios"), label)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://a/b/"}
    )
    assert scratch.new_scratch_path(session).startswith("hdfs://a/b/dialbook-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark) as retain:
        scoped_files = scratch.materialize(outer_df).inputFiles()
        retained_df = retain(outer_df)
    assert not any(glob_paths(spark, file) for file in scoped_files)
    assert outer_df.count() == retained_df.count() == 3


def test_staging_overwrites_staged_rows_and_preserves_live_table(spark):
    database = Database.of_session(spark)
    schema = "k string, v string"
    database.write_table(create_df(spark, schema, [("live", "x")]), "people")
    rows = [("a", None), ("a ", ""), ("A", "é" * 40_000)]
    for _ in range(2):
        assert to_multiset(
            database.stage(create_df(spark, schema, rows), "people", "k")
        ) == to_multiset(rows)
    assert to_multiset(database.read_table(spark, "people", ["k"])) == to_multiset(
        [("live",)]
    )
    assert "jdbc" not in repr(database)


def test_restages_rows_duplicated_by_task_retry(spark):
    class RetryOnceDatabase(Database):
        def write_table(self, df, table, *options):
            super().write_table(df, table, *options)
            if next(retries, False):
                super().write_table(df, table)

    retries = iter([True])
    input_df = create_df(spark, "k string", [("a",), ("b",)])
    assert to_multiset(
        RetryOnceDatabase.of_session(spark).stage(input_df, "people", "k")
    ) == to_multiset(input_df)
