"""Analytics on the stored zone transitions: travel times, frequent paths and graph algorithms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from fleetzones import schemas
from fleetzones.functions.times import (
    HOUR,
    WEEK,
    seconds_between,
    subtract_seconds,
    utc_hour,
)
from fleetzones.operators.communities import detect_communities
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.pagerank import compute_pagerank
from fleetzones.operators.quantiles import (
    median,
    compute_median_and_mad,
    quantile,
    compute_value_counts,
)
from fleetzones.operators.shortest_paths import find_shortest_paths
from fleetzones.operators.timeline import Timeline, last_non_null_before
from fleetzones.sources.storage import materialize

ZONE_PAIR_KEY = ["from_zone_id", "to_zone_id"]


def deduplicate_transitions(transitions: DataFrame) -> DataFrame:
    """Drop exact duplicate transitions."""
    return transitions.select(*schemas.ZONE_TRANSITIONS.names).distinct()


def departure_time_of_week() -> Column:
    """Return a timestamp with the weekday and time of day of a transition's departure.

    The travel time is taken modulo one week to avoid overflow.
    """
    return subtract_seconds("transition_time", col("travel_time_seconds") % WEEK)


def build_travel_time_matrix(transitions: DataFrame) -> DataFrame:
    """Compute transition and vehicle counts and min, median and p90 travel times per zone pair and departure hour."""
    group_cols = [*ZONE_PAIR_KEY, "hour_of_day"]
    deduplicated = deduplicate_transitions(transitions).withColumn(
        "hour_of_day", utc_hour(departure_time_of_week())
    )
    counts = deduplicated.groupBy(*group_cols).agg(
        count("*").alias("moves"), count_distinct("vehicle_id").alias("vehicles")
    )
    travel_times = (
        compute_value_counts(deduplicated, group_cols, "travel_time_seconds")
        .groupBy(*group_cols)
        .agg(
            F.min("travel_time_seconds").alias("min_seconds"),
            median("travel_time_seconds").alias("median_seconds"),
            quantile("travel_time_seconds", 90).alias("p90_seconds"),
        )
    )
    return counts.join(travel_times, group_cols)


def detect_slow_transitions(
    transitions: DataFrame, min_transitions: int = 5, mad_threshold: int = 5
) -> DataFrame:
    """Find transitions more than `mad_threshold` median absolute deviations slower than their zone pair's median."""
    deduplicated = deduplicate_transitions(transitions)
    baseline = compute_median_and_mad(
        deduplicated, ZONE_PAIR_KEY, "travel_time_seconds"
    ).where(col("total") >= min_transitions)
    return (
        join_lookup(deduplicated, materialize(baseline), ZONE_PAIR_KEY)
        .where(col("travel_time_seconds") > col("median") + mad_threshold * col("mad"))
        .selectExpr(
            "transition_time",
            "vehicle_id",
            "route_id",
            *ZONE_PAIR_KEY,
            "travel_time_seconds",
            "median AS median_seconds",
            "mad AS mad_seconds",
        )
    )


def find_frequent_paths(
    transitions: DataFrame, max_gap_seconds: int = HOUR, min_vehicles: int = 2
) -> DataFrame:
    """Find three- and four-zone paths that at least `min_vehicles` vehicles travelled in consecutive transitions."""
    order_cols = ["transition_time", *ZONE_PAIR_KEY]
    vehicle_transitions = transitions.select("vehicle_id", *order_cols)
    timeline = Timeline.plan(vehicle_transitions, ["vehicle_id"], order_cols)
    lagged = timeline.with_previous(
        vehicle_transitions.distinct(), before=struct(*order_cols)
    )
    continues_path = (col("before.to_zone_id") == col("from_zone_id")) & (
        seconds_between("before.transition_time", "transition_time") <= max_gap_seconds
    )
    with_previous_zone = lagged.withColumn(
        "one_back", when(continues_path, col("before.from_zone_id"))
    )
    paths_expr = """stack(2,
        one_back, from_zone_id, to_zone_id, NULL,
        earlier.one_back, one_back, from_zone_id, to_zone_id) AS (zone_1, zone_2, zone_3, zone_4)"""
    return (
        timeline.scan(
            with_previous_zone, earlier=last_non_null_before(struct("one_back"))
        )
        .selectExpr("vehicle_id", paths_expr)
        .where("zone_1 IS NOT NULL AND zone_2 IS NOT NULL")
        .groupBy("zone_1", "zone_2", "zone_3", "zone_4")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
        .where(col("vehicles") >= min_vehicles)
    )


def compute_zone_pagerank(transitions: DataFrame) -> DataFrame:
    """Compute each zone's PageRank in the transition graph, with its inbound and outbound transition counts."""
    weights = deduplicate_transitions(transitions).groupBy(*ZONE_PAIR_KEY).count()
    edges = materialize(weights.toDF("source", "target", "weight"))
    degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (zone_id, moves_in, moves_out)"
        )
        .groupBy("zone_id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return compute_pagerank(edges).toDF("zone_id", "score").join(degrees, "zone_id")


def find_fastest_paths(transitions: DataFrame, min_transitions: int = 3) -> DataFrame:
    """Compute total time and hop count for all-pairs shortest paths between zones, weighted by median travel time."""
    valid_transitions = deduplicate_transitions(transitions).where(
        "travel_time_seconds >= 0 AND from_zone_id <> to_zone_id"
    )
    edges = (
        compute_value_counts(valid_transitions, ZONE_PAIR_KEY, "travel_time_seconds")
        .where(col("total") >= min_transitions)
        .groupBy(*ZONE_PAIR_KEY)
        .agg(median("travel_time_seconds"))
        .toDF("source", "target", "cost")
    )
    return find_shortest_paths(materialize(edges)).toDF(
        *ZONE_PAIR_KEY, "total_seconds", "hops"
    )


def detect_zone_communities(transitions: DataFrame) -> DataFrame:
    """Group zones into communities that keep most transitions internal, each labelled with its smallest zone id."""
    edges = materialize(
        deduplicate_transitions(transitions)
        .where("from_zone_id <> to_zone_id")
        .groupBy(least(*ZONE_PAIR_KEY), greatest(*ZONE_PAIR_KEY))
        .count()
        .toDF("a", "b", "weight")
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS zone_id", "weight")
    degrees = endpoints.groupBy("zone_id").agg(F.sum("weight").alias("weight"))
    return (
        detect_communities(edges)
        .toDF("zone_id", "community_id")
        .join(degrees, "zone_id")
    )
