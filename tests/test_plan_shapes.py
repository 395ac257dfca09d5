"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetzones.operators.geofence import Geofence, find_transitions
from fleetzones.plans.common import pings, load_zone_index
from fleetzones.plans.registry import QUERIES, get_query_sql
from fleetzones.session import BROADCAST_BYTES, MIN_SLICE_ROWS, configured
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["zone_density", "stop_visits", "zone_overlaps", "density_late_pings", "gps_jumps"],
)
def test_matching_uses_equi_joins_and_no_python_udfs(plan_of, tiny_slices, name):
    assert not re.search("Cartesian|NestedLoop|Python|MapInArrow", plan_of(name))


def test_density_prunes_unused_columns(plan_of):
    plan = plan_of("zone_density")
    assert "IsNotNull(latitude), IsNotNull(longitude)" in plan
    assert not re.search("trip_id|bearing|ingested_at", plan)


def test_catalog_above_threshold_is_not_broadcast(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of("tag_zones")
    with configured(spark, {BROADCAST_BYTES.key: "0"}):
        assert "Broadcast" not in plan_of("tag_zones")


def test_reports_use_predicate_pushdown_and_top_n(plan_of):
    assert "EqualTo(vehicle_id,BUS_1002)" in plan_of("vehicle_history")
    assert "TakeOrderedAndProject" in plan_of("latest_alerts")


def test_merging_sliced_transitions_does_not_rescan_archive(
    spark, odd_dir, tiny_slices
):
    transitions_df = find_transitions(
        pings(spark, odd_dir), load_zone_index(spark, odd_dir)
    )
    assert not any("vehicle_positions" in path for path in transitions_df.inputFiles())


def test_sliced_transitions_do_not_merge_visits_across_slices(spark, odd_dir, capsys):
    with (
        configured(spark, {MIN_SLICE_ROWS.key: "10"}),
        Geofence(pings(spark, odd_dir), load_zone_index(spark, odd_dir)) as geofence,
    ):
        geofence.transitions().explain("formatted")
    plan = capsys.readouterr().out
    assert "_carried_before" in plan and "_carried_visit_no" not in plan


def test_materialized_zone_index_does_not_rebuild_grid(spark, data_dir):
    tagged_df = load_zone_index(spark, data_dir).stored().tag(pings(spark, data_dir))
    assert not any(path.endswith("zones.parquet") for path in tagged_df.inputFiles())


@pytest.mark.parametrize("slice_rows", [1, 10**9], ids=["cut", "whole"])
def test_visit_partition_count_scales_with_ping_count(spark, data_dir, slice_rows):
    rows_per_task = pings(spark, data_dir).count() // 24
    with configured(
        spark,
        {
            "spark.fleetzones.taskRows": str(rows_per_task),
            MIN_SLICE_ROWS.key: str(slice_rows),
        },
    ):
        visits = (
            QUERIES["stop_visits"](spark, data_dir)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert len(visits["task"].unique()) > 12
    assert_matches_sql(
        visits.drop_columns("task"), get_query_sql("stop_visits"), data_dir
    )
