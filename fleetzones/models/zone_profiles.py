"""Cluster zones by daily activity profile, using k-means on each hour's share of the vehicle counts.

Both k-means++ initialization and Lloyd's algorithm run as Spark aggregations over all zones. The result is sensitive to
initialization, so several trials run in each aggregation and the lowest-cost one is kept. Hash-based sampling and
fixed-point sums make the result deterministic.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from fleetzones.functions.times import utc_hour
from fleetzones.operators.density import get_max_vehicle_counts

HOURS_PER_DAY = 24

_NUM_TRIALS = 16
_FIXED_POINT_SCALE = 2**32

CentroidsByTrial = dict[int, list[list[float]]]


def build_profiles(density: DataFrame) -> DataFrame:
    """Return each zone's `profile` (share of vehicle counts by hour of day) and `peak_hour` (the earliest on ties)."""
    counts = (
        get_max_vehicle_counts(density)
        .where("vehicle_count >= 1")
        .withColumn("hour", utc_hour("window_end"))
    )
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour}, double(vehicle_count), 0))"
        for hour in range(HOURS_PER_DAY)
    )
    zone_totals = counts.groupBy("zone_id").agg(
        expr(f"array({hourly_sums_sql}) AS hourly"),
        expr("sum(double(vehicle_count)) AS total"),
    )
    return zone_totals.selectExpr(
        "zone_id",
        "int(array_position(hourly, array_max(hourly)) - 1) AS peak_hour",
        "transform(hourly, count -> count / total) AS profile",
    )


def fit(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Run k-means on the materialized `profiles` and return one row (`cluster_no`, `centre`) per cluster."""
    active_trials, converged, seen = _init_centroids(profiles, clusters), [], set()
    while active_trials:
        seen |= {(trial, str(centroids)) for trial, centroids in active_trials.items()}
        means, costs = _run_lloyd_step(profiles, active_trials)
        converged += [
            (costs[trial], centroids)
            for trial, centroids in means.items()
            if (trial, str(centroids)) in seen
        ]
        active_trials = {
            trial: centroids
            for trial, centroids in means.items()
            if (trial, str(centroids)) not in seen
        }
    _, centroids = min(converged, default=(0, []))
    model = pa.table({"cluster_no": range(len(centroids)), "centre": centroids})
    return profiles.sparkSession.createDataFrame(
        model, "cluster_no INT, centre ARRAY<DOUBLE>"
    )


def predict(model: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the `cluster_no` of the nearest centroid to each profile."""
    centroids = model.selectExpr(
        "sort_array(collect_list(struct(cluster_no, centre))).centre"
    ).scalar()
    with_centroids = profiles.withColumn("centres", centroids)
    return with_centroids.withColumn(
        "cluster_no", _nearest_centroid(col("centres"))["number"]
    ).drop("centres")


def _init_centroids(profiles: DataFrame, clusters: int) -> CentroidsByTrial:
    """Run k-means++ for each trial, sampling profiles weighted by squared distance to the nearest chosen centroid."""
    centroids: CentroidsByTrial = {trial: [] for trial in range(_NUM_TRIALS)}
    for cluster_no in range(clusters):
        uniform = (
            shiftrightunsigned(xxhash64("zone_id", "trial", lit(cluster_no)), 12) + 0.5
        ) / 2.0**52
        priority = coalesce("gap", lit(1.0)) / -log(uniform)
        samples = (
            _assign_clusters(profiles, centroids)
            .groupBy("trial")
            .agg(max_by("profile", priority), F.max(priority))
        )
        for trial, profile, max_priority in samples.collect():
            centroids[trial] += [profile] if max_priority > 0 else []
    return centroids


def _run_lloyd_step(
    profiles: DataFrame, centroids: CentroidsByTrial
) -> tuple[CentroidsByTrial, dict[int, int]]:
    """Return each trial's cluster means and its cost, the sum of squared distances to the input `centroids`."""
    sums_sql = ", ".join(
        f"sum(bigint(profile[{hour}] * {_FIXED_POINT_SCALE}))"
        for hour in range(HOURS_PER_DAY)
    )
    agg_exprs = (
        f"array({sums_sql}) AS sums",
        "count(*) AS zones",
        f"sum(bigint(gap * {_FIXED_POINT_SCALE})) AS cost",
    )
    means, costs = {}, {}
    for row in sorted(
        _assign_clusters(profiles, centroids)
        .groupBy("trial", "number")
        .agg(*map(expr, agg_exprs))
        .collect()
    ):
        means.setdefault(row.trial, []).append(
            [total / row.zones / _FIXED_POINT_SCALE for total in row.sums]
        )
        costs[row.trial] = costs.get(row.trial, 0) + row.cost
    return means, costs


def _assign_clusters(profiles: DataFrame, centroids: CentroidsByTrial) -> DataFrame:
    """Return one row per profile and `trial`, with the nearest centroid's index (`number`) and squared distance (`gap`)."""
    trials_json = json.dumps(
        [{"trial": trial, "centres": vectors} for trial, vectors in centroids.items()]
    )
    trials = from_json(
        lit(trials_json), "ARRAY<STRUCT<trial INT, centres ARRAY<ARRAY<DOUBLE>>>>"
    )
    return profiles.select("*", inline(trials)).select(
        "*", inline(array(_nearest_centroid(col("centres"))))
    )


def _nearest_centroid(centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return array_min(
        transform(
            centroids,
            lambda c, i: struct(squared_distance(c).alias("gap"), i.alias("number")),
        )
    )
