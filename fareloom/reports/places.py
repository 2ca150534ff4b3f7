"""Demand, fare and profitability reports by route and zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, struct, try_divide

from fareloom.functions import labels
from fareloom.functions.numbers import total
from fareloom.operators.cells import ROUTE, sum_columns
from fareloom.operators.joins import join_lookup
from fareloom.operators.ranking import flag_above_mean, top_k
from fareloom.operators.zones import filter_by_borough
from fareloom.reports.periods import average_cells_by
from fareloom.sources.storage import materialize

ROUTE_MEASURES = ("demand", "avg_fare", "avg_distance", "profitability")


def profitability(agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute demand, average fare and two fare-per-distance metrics for each route or zone.

    ``profitability`` divides the average fare by the average of each input row's *total* distance, so it favours
    low-demand locations, where cabs face little competition. ``fare_per_mile`` is total fare over total distance.
    """
    avg_fare = avg("avg_fare_amount")
    avg_distance = avg("total_trip_distance")
    return agg_df.groupBy(*keys).agg(
        F.sum("total_ride_count").alias("demand"),
        avg_fare.alias("avg_fare"),
        avg_distance.alias("avg_distance"),
        try_divide(avg_fare, avg_distance).alias("profitability"),
        try_divide(F.sum("total_fare_amount"), F.sum("total_trip_distance")).alias(
            "fare_per_mile"
        ),
    )


def labelled_routes(agg_df: DataFrame) -> DataFrame:
    """Return profitability per route, with a single-line label and a wrapped label for charts."""
    route = labels.route_label(*ROUTE)
    label_cols = [
        route.alias("route"),
        labels.one_word_per_line(route).alias("route_short_name"),
    ]
    return profitability(agg_df, ROUTE).select(
        *ROUTE, *label_cols, *ROUTE_MEASURES, "fare_per_mile"
    )


def rank_routes(agg_df: DataFrame, k: int = 20, min_rides: int = 1000) -> DataFrame:
    """Return the top k routes by demand, by fare and by profitability. ``min_rides`` applies to the last two."""
    routes = profitability(agg_df, ROUTE).withColumn(
        "measures", struct(*ROUTE_MEASURES)
    )
    scores_df = routes.unpivot(
        [*ROUTE, "measures"],
        ["demand", "avg_fare", "profitability"],
        "ranking",
        "score",
    )
    eligible_df = scores_df.filter(
        (col("ranking") == "demand") | (col("measures.demand") >= min_rides)
    )
    top_routes = top_k(eligible_df, k, [desc("score"), *ROUTE], within=["ranking"])
    return top_routes.select("ranking", "place", *ROUTE, "measures.*")


def total_by_route(clean_trips: DataFrame, k: int = 40) -> DataFrame:
    """Sum rides, fares, revenue, passengers and distance by route label, flagging the top k by ride count."""
    aggs = {
        "total_rides": count("*"),
        "total_fares": total("fare_amount"),
        "total_revenue": total("total_amount"),
        "total_passenger_count": total("passenger_count"),
        "total_trip_distance": total("trip_distance"),
    }
    pairs_df = clean_trips.groupBy(*ROUTE).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    routes = materialize(
        pairs_df.groupBy(labels.route_label(*ROUTE).alias("route")).agg(
            *sum_columns(aggs)
        ),
        "routes",
    )
    top_routes = top_k(routes, k, [desc("total_rides"), "route"]).select(
        "route", "place"
    )
    return join_lookup(routes, top_routes, "route").select(
        *routes.columns, isnotnull("place").alias(f"in_top_{k}")
    )


def zone_map(agg_df: DataFrame, shapes: DataFrame, borough: str) -> DataFrame:
    """Left join a borough's zone geometries to pickup zone metrics by name. Zones without trips get nulls."""
    zone_metrics = profitability(agg_df, ["pickup_zone"]).withColumnRenamed(
        "pickup_zone", "zone_name"
    )
    joined_df = filter_by_borough(shapes, borough).join(
        zone_metrics, "zone_name", "left"
    )
    return joined_df.select("shape_id", "zone_name", "shape_wkb", *ROUTE_MEASURES)


def busiest_zones(agg_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k pickup zones by average demand, flagging fares above the mean of those zones."""
    top_zones = top_k(
        average_cells_by(agg_df, "pickup_zone"), k, [desc("avg_demand"), "pickup_zone"]
    )
    return flag_above_mean(top_zones, "avg_fare_amount", "top_mean_fare")
