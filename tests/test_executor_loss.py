"""Check that results are unchanged when executor loss removes shuffle output and cached blocks."""

from fleetzones.operators.geofence import Geofence
from fleetzones.plans import common, geofencing
from fleetzones.session import MIN_SLICE_ROWS, configured
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_cached_geofence_results_are_recomputed_after_executor_loss(spark, odd_dir):
    with (
        configured(spark, {MIN_SLICE_ROWS.key: "100"}),
        Geofence(
            common.pings(spark, odd_dir), common.load_zone_index(spark, odd_dir)
        ) as geofence,
    ):
        geofence.transitions().count()
        simulate_executor_loss(spark)
        assert_matches_sql(
            geofence.transitions().toArrow(),
            geofencing.ZONE_TRANSITIONS_BACKFILL_SQL,
            odd_dir,
        )


def test_materialized_results_survive_executor_loss(spark, odd_dir):
    headways_df = geofencing.route_headways(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(headways_df.toArrow(), geofencing.ROUTE_HEADWAYS_SQL, odd_dir)
