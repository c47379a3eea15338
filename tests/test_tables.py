from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventmart.scratch import materialize, measure, get_scratch_dir, working_tables
from eventmart.sinks.tables import HistoryTable, Table
from eventmart.sinks.versions import VersionFolder
from eventmart.sources.schemas import BIGINT, STRING, SchemaError, schema
from tests.support import Interrupted, assert_same_rows, list_subfolders, make_df

SCHEMA = schema(k=BIGINT, v=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_read_before_first_write_returns_empty_df_with_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA)
    assert (table.exists(), table.read().schema, table.read().count()) == (
        False,
        SCHEMA,
        0,
    )


def test_replace_resolves_columns_by_name_and_rejects_incompatible_types(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, "v string, extra int, k int", [("a", 0, 1)]))
    with pytest.raises(SchemaError, match="k must be bigint"):
        table.replace(make_df(spark, "k string, v string", []))
    assert_same_rows(table.read(), [(1, "a")])


def test_failed_write_preserves_existing_rows_and_removes_partial_output(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows((1, "old")))
    failing_df = spark.range(9).selectExpr(
        "id AS k", "if(id = 8, raise_error('broken'), 'x') AS v"
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(1, "old")])
    assert len(list_subfolders(tmp_path)) == 1


def test_ignores_uncommitted_write_and_retains_other_runs_obsolete_versions(
    spark, tmp_path, rows
):
    Table(spark, str(tmp_path), SCHEMA).replace(rows((1, "first")))
    uncommitted_dir = tmp_path / "v00000002.full.0000"
    uncommitted_dir.mkdir()
    # Simulate a partially written Parquet file with dummy content.
    (uncommitted_dir / "part-0.parquet").write_text("PAR1")
    table = Table(spark, str(tmp_path), SCHEMA)
    assert_same_rows(table.read(), [(1, "first")])
    assert VersionFolder(spark, table.path).obsolete() == []

    for value in "abcd":
        table.replace(rows((1, value)))
    assert [int(name[1:9]) for name in list_subfolders(tmp_path)] == [1, 2, 5, 6]
    obsolete_paths = VersionFolder(spark, table.path).obsolete()
    assert [Path(path).name for path in obsolete_paths] == list_subfolders(tmp_path)[:3]


def test_merge_applies_upserts_and_deletes_across_compactions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, key=["k"], max_change_sets=2)
    expected = {}
    change_sets = [
        {1: "a", 2: "b", 3: "c"},
        {1: "gone"},
        {2: None},
        {1: "back", 3: "gone"},
        {},
        {9: "gone"},
    ]
    for step, changes in enumerate(change_sets):
        table.merge(
            rows(*changes.items()), delete_if=col("v") == "gone", tag=f"step-{step}"
        )
        expected = {k: v for k, v in (expected | changes).items() if v != "gone"}
        assert_same_rows(table.read(), expected.items())
        assert table.last_tag() == f"step-{step}"
    assert sum(".full-" in name for name in list_subfolders(tmp_path)) == 2


def test_registered_table_can_be_queried_reregistered_and_dropped(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA, key=["k"])
    table.replace(rows((1, "a")))
    table.register("letters")
    assert_same_rows(spark.table("letters"), [(1, "a")])
    table.merge(rows((2, "b")))
    table.register("letters")
    assert_same_rows(spark.table("letters"), [(1, "a"), (2, "b")])
    spark.sql("DROP TABLE letters")
    assert table.read().count() == 2


def test_put_overwrites_only_target_partition_even_with_empty_input(
    spark, tmp_path, rows
):
    history = HistoryTable(spark, str(tmp_path), SCHEMA)
    for part, values in [
        ("x", [(1, "a")]),
        ("y", [(2, "b")] * 2),
        ("z", [(3, "c")]),
        ("x", []),
    ]:
        history.put(part, rows(*values))
    assert history.parts() == {"x", "y", "z"}
    assert_same_rows(history.read(), [(2, "b"), (2, "b"), (3, "c")])
    assert_same_rows(history.read(excluding="y"), history.read_part("z"))


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_result = measure(spark.range(5), top=F.max("id"))
    with pytest.raises(Interrupted), working_tables():
        file_uri = materialize(spark.range(5)).inputFiles()[0]
        raise Interrupted
    assert spark.conf.get("spark.checkpoint.dir") in file_uri
    assert not Path(file_uri.removeprefix("file://")).exists()
    assert (outer_result.count, outer_result.figures, outer_result.rows.count()) == (
        5,
        {"top": 4},
        5,
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
