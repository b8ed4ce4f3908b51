"""Cluster scalability tests: physical plans, data skew and the shared checkpoint directory."""

import random
import re
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lit,
    rand,
    row_number,
    when,
)

from roadbeat.jobs.pages import PageQueries
from roadbeat.operators.cleaning import clean_alerts, dedupe_within_days
from roadbeat.operators.merging import left_join_stored
from roadbeat.operators.relational import with_group_totals
from roadbeat.operators.sequences import with_row_numbers, range_partition_into_slices
from roadbeat.operators.time_ranges import MAX_RANGES, TimeRanges
from roadbeat.plans import counts, live, serving
from roadbeat.session import session_setting
from roadbeat.sources.cities import us_metro_areas
from roadbeat.sources.dataset import read_table, read_tables
from roadbeat.workspace import materialise, shared_folder, work_scope
from tests.comparing import assert_frames_equal
from tests.frames import make_df
from tests.metrics import measure_query_shuffles


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_uses_one_shuffle_with_map_side_limit_and_no_python_udfs(
    spark, odd_dir, plan_of
):
    snapshots = read_table(spark, str(odd_dir), "archived_snapshots")
    plan_nodes = nodes(plan_of(clean_alerts(snapshots, us_metro_areas(spark))))
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")
    assert {node for node in plan_nodes if re.search("Join|Python|Arrow", node)} == {
        "BroadcastHashJoin"
    }


def test_scans_prune_columns_and_push_down_time_filters(spark, odd_dir, plan_of):
    assert "struct<city:string,time_stamp:bigint,type:string>" in plan_of(
        counts.rank_cities(spark, str(odd_dir))
    )
    plan = plan_of(live.live_markers(spark, str(odd_dir), as_of=1000))
    assert (
        "LessThanOrEqual(seen_at,1000)" in plan and "GreaterThan(seen_at,700)" in plan
    )


def test_page_lookup_prunes_partitions_and_pushes_down_filters_in_every_scan(
    spark, odd_dir, tmp_path, plan_of
):
    for _ in range(2):
        serving.load_hotspots(spark, str(odd_dir), str(tmp_path))
    plan = plan_of(
        PageQueries(spark, str(tmp_path)).hotspots(
            us_metro_areas(spark), "dc", "jam", "Friday", "5pm"
        )
    )
    partition_filters, pushed_filters = (
        re.findall(rf"^{kind}Filters: .*", plan, re.MULTILINE)
        for kind in ("Partition", "Pushed")
    )
    assert len(partition_filters) == len(pushed_filters) > 1
    assert all("= dc)" in line for line in partition_filters)
    assert all(
        "EqualTo(type,JAM)" in line and "LessThanOrEqual(hour,17)" in line
        for line in pushed_filters
    )


def test_row_numbering_splits_skewed_group_into_balanced_slices(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("hhhhhhab"), rng.choice([5] * 6 + [1, 9]), n, rng.choice([n, None]))
        for n in range(4000)
    ]
    skewed_df = make_df(
        spark, "city string, time bigint, id bigint, value bigint", rows
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        sliced_df = range_partition_into_slices(skewed_df, ["city", "time", "id"])
    assert (
        sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 5
    )

    city_window = Window.partitionBy("city").orderBy("time", "id")
    expected_df = skewed_df.withColumns(
        {
            "position": row_number().over(city_window).cast("long"),
            "previous_value": lag("value").over(city_window),
        }
    )
    assert_frames_equal(
        with_row_numbers(sliced_df, ["city"], ["time", "id"], previous="value"),
        expected_df,
    )


def test_group_totals_use_adaptive_skew_join(spark):
    group_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = materialise(
        spark.range(90_000, numPartitions=8).withColumn("group", group_key)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with ExitStack() as stack:
        for conf_key, value in skew_join_conf.items():
            stack.enter_context(session_setting(spark, conf_key, value))
        assert (
            "skew=true"
            in measure_query_shuffles(
                with_group_totals(skewed_df, ["group"], size=count("*"))
            ).plan
        )


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(session_setting(spark, conf_key, 3))
    first_stack.close()
    assert spark.conf.get(conf_key) == "3"
    second_stack.close()
    assert spark.conf.get(conf_key) == original_value


def test_deduplication_is_idempotent_and_unaffected_by_row_order_or_duplicates(
    spark, odd_dir
):
    observations, cities = read_tables(spark, str(odd_dir), "observations", "cities")
    deduped_df = dedupe_within_days(observations, cities)
    assert_frames_equal(dedupe_within_days(deduped_df, cities), deduped_df)
    assert_frames_equal(
        dedupe_within_days(observations.union(observations).orderBy(rand(1)), cities),
        deduped_df,
    )


def test_time_ranges_cover_all_batch_timestamps_and_exclude_largest_gaps(spark):
    timestamps = [86400 * day * day + 7 for day in range(3 * MAX_RANGES)]
    batch_df = make_df(spark, "time bigint", list(zip(timestamps)))
    in_range = TimeRanges.of(batch_df, "time").widened(10).hold("time")
    assert (
        batch_df.withColumn("time", explode(array(col("time") - 10, col("time") + 10)))
        .filter(~in_range)
        .isEmpty()
    )
    assert (
        batch_df.withColumn("time", col("time") + 11).filter(~in_range).count()
        == MAX_RANGES
    )
    assert batch_df.filter(
        TimeRanges.of(batch_df.limit(0), "time").hold("time")
    ).isEmpty()


def test_intermediate_results_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialise(spark.range(1))
    with work_scope():
        (uri,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
        file_path = Path(urlparse(uri).path)
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not file_path.exists()
    assert outer_scope_df.count() == 1


def test_small_merge_does_not_shuffle_large_stored_table(spark, plan_of):
    stored_df = spark.range(10**12).withColumn("stored", lit(True))
    plan_nodes = nodes(plan_of(left_join_stored(spark.range(5), stored_df, ["id"])))
    after_stored_scan = plan_nodes[plan_nodes.index("Range") :]
    assert (
        "Exchange"
        not in after_stored_scan[: after_stored_scan.index("BroadcastHashJoin")]
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
