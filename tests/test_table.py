import random

import pytest
from pyspark.sql.functions import lit, raise_error

from roadbeat.sources.table import (
    DELETED_COLUMN,
    MAX_PARTS,
    MicroBatch,
    TableLayout,
    Table,
)
from tests.frames import make_df

UNPARTITIONED_LAYOUT = TableLayout(key=("city", "type"), order=("type",))
CITY_PARTITIONED_LAYOUT = TableLayout(
    key=("city", "type"), folders=("city",), order=("type",)
)
SCHEMA = "city string, type string, count int"


def read_sorted_rows(table, **filters):
    return sorted(table.read(**filters).collect(), key=repr)


@pytest.mark.parametrize("layout", [UNPARTITIONED_LAYOUT, CITY_PARTITIONED_LAYOUT])
def test_upsert_overwrites_matching_keys_and_preserves_other_rows(
    spark, tmp_path, layout
):
    table = Table(spark, str(tmp_path), layout)
    table.upsert(
        make_df(spark, SCHEMA, [("a", "JAM", 5), ("a", None, 1), ("", "JAM", 2)])
    )
    table.upsert(
        make_df(spark, SCHEMA, [("a", "JAM", 3), ("a", None, 9), ("007", "JAM", 1)])
    )
    assert read_sorted_rows(table) == [
        ("", "JAM", 2),
        ("007", "JAM", 1),
        ("a", "JAM", 3),
        ("a", None, 9),
    ]
    assert read_sorted_rows(table, city="") == [("", "JAM", 2)]


def test_repeated_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    rng, reference_counts = random.Random(1), {}
    table = Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT, grace_s=0)
    for step in range(2 * MAX_PARTS + 3):
        changes = [
            ("a", str(key), step, rng.random() < 0.3)
            for key in rng.sample(range(12), 4)
        ]
        table.upsert(make_df(spark, f"{SCHEMA}, {DELETED_COLUMN} boolean", changes))
        reference_counts |= {
            key: None if deleted else count for _, key, count, deleted in changes
        }
    expected = [
        (key, count) for key, count in reference_counts.items() if count is not None
    ]
    assert sorted(table.read().select("type", "count").collect()) == sorted(expected)
    assert len(list(tmp_path.glob("rows-*"))) <= MAX_PARTS


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT)
    table.create(make_df(spark, SCHEMA, [("a", "JAM", 5)]))
    failing_df = table.read().withColumn(
        "count", raise_error("stopped on purpose").cast("int")
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(failing_df)
    assert read_sorted_rows(table) == [("a", "JAM", 5)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT)
    table.replace(make_df(spark, SCHEMA, [("a", "JAM", 1)]))
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [("b", "JAM", 2)]))
    assert snapshot_df.collect() == [("a", "JAM", 1)]
    assert read_sorted_rows(table) == [("b", "JAM", 2)]


def test_files_from_previous_run_are_never_deleted(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", "JAM", 1)])
    Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT).create(df)
    previous_run_paths = set(tmp_path.rglob("*"))
    reopened_table = Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT, grace_s=0)
    for _ in range(3):
        reopened_table.replace(df)
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_append_is_idempotent_per_stream_and_batch_id(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", "JAM", 1)])
    for batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
        MicroBatch("other", 0),
        MicroBatch("one", 1),
    ):
        Table(spark, str(tmp_path)).append(df, batch)
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_empty_table_preserves_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path), CITY_PARTITIONED_LAYOUT)
    table.create(make_df(spark, SCHEMA, []))
    assert (
        table.read().columns == ["city", "type", "count"]
        and read_sorted_rows(table) == []
    )


def test_invalid_operations_raise_errors(spark, tmp_path):
    table = Table(spark, str(tmp_path), UNPARTITIONED_LAYOUT)
    df = make_df(spark, SCHEMA, [("a", "JAM", 1)])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(df)
    with pytest.raises(FileExistsError):
        table.create(df)
    with pytest.raises(ValueError, match="differ"):
        table.upsert(df.withColumn("count", lit("one")))
    with pytest.raises(ValueError, match="upserted"):
        table.append(df)
