"""Approximate distinct vehicle and trip counts over any range of hours, from stored HyperLogLog sketches.

Density counts are not additive, since a bus can appear in many windows. Sketches can be merged instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from fleetzones.functions.ids import null_if_empty
from fleetzones.functions.times import DAY, HOUR, period_start
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.schemas import BINARY, STRING, TIMESTAMP, schema
from fleetzones.sources.day_table import TableLayout

VISITOR_SKETCHES = TableLayout(
    name="visitor_sketches",
    schema=schema(
        zone_id=STRING, hour_start=TIMESTAMP, vehicle_sketch=BINARY, trip_sketch=BINARY
    ),
    time_column="hour_start",
    sort_columns=("zone_id", "hour_start"),
)

# 2**13 registers take about 4 KB and give a standard error near 1.2%.
_REGISTER_BITS = 13


def build_hourly_sketches(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Build one sketch table row for each zone and hour with at least one ping."""
    return (
        zones.join(pings)
        .select(
            "zone_id",
            period_start("event_time", HOUR).alias("hour_start"),
            "vehicle_id",
            "trip_id",
        )
        .groupBy("zone_id", "hour_start")
        .agg(
            hll_sketch_agg("vehicle_id", _REGISTER_BITS).alias("vehicle_sketch"),
            hll_sketch_agg(null_if_empty("trip_id"), _REGISTER_BITS).alias(
                "trip_sketch"
            ),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips at each `grain`: zone by `hour`, zone by `day`, `zone` and `all` zones.

    Filter the sketches first to restrict the estimates to a range of hours or a set of zones.
    """
    grains_expr = """stack(4,
        'hour', zone_id, hour_start,
        'day', zone_id, day_start,
        'zone', zone_id, NULL,
        'all', NULL, NULL) AS (grain, zone_id, period_start)"""
    return (
        sketches.withColumn("day_start", period_start("hour_start", DAY))
        .selectExpr(grains_expr, "vehicle_sketch", "trip_sketch")
        .groupBy("grain", "zone_id", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("vehicle_sketch")).alias("vehicles"),
            hll_sketch_estimate(hll_union_agg("trip_sketch")).alias("trips"),
        )
    )
