"""Long-running, resumable batch jobs. Rerun a job with the same ``out_dir`` to resume it.

Each output directory is tied to one configuration. Changes to the input files are not detected, so use a new
directory for reports and models when the inputs change.
"""

import logging
from collections.abc import Mapping
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareloom.ml.base import TooFewRowsError
from fareloom.ml.evaluation import scores
from fareloom.ml.settings import Regressor
from fareloom.operators import cells
from fareloom.operators.cells import HOUR_SLOT, ROUTE_PERIOD, TRIP_TOTAL_COLUMNS
from fareloom.operators.sampling import SPLIT_SEED, TEST, filter_splits
from fareloom.operators.zones import filter_named_routes
from fareloom.plans.data import TripData
from fareloom.plans.features import build_route_inputs
from fareloom.plans.forecasting import ACTUAL
from fareloom.plans.route_forecasts import (
    DEMAND_TASK,
    DEMAND_MODELS,
    FARE_TASK,
    FARE_MODELS,
    RouteTask,
)
from fareloom.reports import daily, periods, places
from fareloom.session import run_concurrently, create_local_df
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import TRIPS_SCHEMA
from fareloom.sources.storage import materialize
from fareloom.sources.tables import LOADED_LINES_DIR, LOADED_TRIPS_DIR
from fareloom.sources.text_lines import steady_scans
from fareloom.sources.trip_files import load_months, parse_lines
from fareloom.study import Study

log = logging.getLogger(__name__)

_RUN_SUMMARY_SCHEMA = (
    "stage string, output string, row_count bigint, mae double, rmse double, r2 double"
)


def monthly_cell_merge(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert each monthly file into the stored route table and return the table.

    Late-arriving trips are merged into the existing aggregates. The table tracks processed files, so they
    are not reread or double-counted.
    """
    data = TripData(spark, data_dir, study)
    updates_df = data.route_totals("file_month").selectExpr(
        *ROUTE_PERIOD,
        *TRIP_TOTAL_COLUMNS,
        "file_month AS first_file_month",
        "file_month AS last_file_month",
    )
    out = OutputFolder.for_job(spark, out_dir, "monthly_cell_merge")
    out.reserve_for(study.year, study.borough)
    table = MonthlyTable(out.subfolder("route_cells"), updates_df.schema, "pickup_date")

    def merge_aggregates(df: DataFrame) -> DataFrame:
        month_bounds = [
            F.min("first_file_month").alias("first_file_month"),
            F.max("last_file_month").alias("last_file_month"),
        ]
        return df.groupBy(*ROUTE_PERIOD).agg(
            *cells.sum_columns(TRIP_TOTAL_COLUMNS), *month_bounds
        )

    # Aggregate all pending files in a single scan, then upsert and commit each file as its own batch.
    file_month = col("first_file_month")
    pending_df = materialize(
        updates_df.filter(~file_month.isin([int(batch) for batch in table.batches])),
        "pending-cells",
    )
    for month in sorted(
        row[0] for row in pending_df.select(file_month).distinct().collect()
    ):
        table.upsert(
            str(month), pending_df.filter(file_month == month), merge_aggregates
        )

    measure_cols = ["total_ride_count", "avg_fare_amount", "total_trip_distance"]
    return cells.with_means(table.read()).select(
        *ROUTE_PERIOD, *measure_cols, "first_file_month", "last_file_month"
    )


def _build_base_aggregates(
    data: TripData, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Build the route-period and hourly aggregates for all reports and route models in one scan of the trips."""
    hourly_routes = out.stage(
        "hourly_routes", lambda: data.route_totals("pickup_hr", named_only=False)
    )
    routes = out.stage(
        "route_cells",
        lambda: cells.roll_up(filter_named_routes(hourly_routes), ROUTE_PERIOD),
    )
    slots = out.stage("hour_slots", lambda: cells.roll_up(hourly_routes, HOUR_SLOT))
    return cells.with_means(routes), cells.with_means(slots)


def _write_reports(
    data: TripData, routes: DataFrame, slots: DataFrame, out: OutputFolder
) -> dict[str, DataFrame]:
    builders = {
        "daily_demand_weather": lambda: daily.demand_with_weather(
            routes, data.weather, data.public_holidays
        ),
        "daily_fare_distance": lambda: daily.fare_with_distance(
            routes, data.public_holidays
        ),
        "daily_fare_weather": lambda: daily.fare_with_weather(routes, data.weather),
        "hourly_demand_fare_profile": lambda: periods.by_hour(slots),
        "band_profile": lambda: periods.by_band(slots),
        "demand_heatmap": lambda: periods.weekday_hour_heatmap(slots),
        "fare_by_month": lambda: periods.by_month(routes),
        "fare_by_weekday": lambda: periods.by_weekday(routes),
        "route_profitability": lambda: places.labelled_routes(routes),
        "route_rankings": lambda: places.rank_routes(routes),
        "zone_map_table": lambda: places.zone_map(
            routes, data.table("zone_shapes"), data.study.borough
        ),
        "top_zones_by_cell_demand": lambda: places.busiest_zones(routes),
    }
    report_dfs = run_concurrently(
        data.spark,
        [partial(out.stage, name, build) for name, build in builders.items()],
    )
    return dict(zip(builders, report_dfs))


def _count_rows_by_table(
    spark: SparkSession, tables: Mapping[str, DataFrame], label: str
) -> DataFrame:
    zero_counts_df = create_local_df(
        spark, [(name, 0) for name in tables], f"{label} string, one int"
    )
    tagged_dfs = (df.select(lit(name), lit(1)) for name, df in tables.items())
    return (
        reduce(DataFrame.union, tagged_dfs, zero_counts_df)
        .groupBy(label)
        .agg(F.sum("one").alias("row_count"))
    )


def yearly_report_run(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write all twelve demand and fare reports to separate directories and return their row counts."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "yearly_report_run")
    out.reserve_for(data_dir, study)
    routes, slots = _build_base_aggregates(data, out.subfolder("_cells"))
    return _count_rows_by_table(
        spark, _write_reports(data, routes, slots, out), "report"
    )


def full_year_run(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    csv_dir: str | None = None,
    seed: int = SPLIT_SEED,
    demand_models: Mapping[str, Regressor] = DEMAND_MODELS,
    fare_models: Mapping[str, Regressor] = FARE_MODELS,
) -> DataFrame:
    """Ingest monthly CSV files, write all reports, train three demand and three fare models, and save predictions.

    Returns one row per output table with its row count, and one row per model with its test metrics. Models
    without training data are omitted.
    """
    source_data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "full_year_run")
    out.reserve_for(data_dir, csv_dir, study, seed, demand_models, fare_models)
    with steady_scans(spark):
        out.once(
            LOADED_LINES_DIR,
            lambda: load_months(parse_lines(source_data.delivered_lines(csv_dir)), out),
        )
    data = source_data.with_trips(out.read_table(LOADED_TRIPS_DIR, TRIPS_SCHEMA))
    routes, slots = _build_base_aggregates(data, out.subfolder("cells"))
    summaries = {
        "load": _count_rows_by_table(
            spark, {"trips": data.trips, "route_cells": routes}, "output"
        ),
        "reports": _count_rows_by_table(
            spark,
            _write_reports(data, routes, slots, out.subfolder("reports")),
            "output",
        ),
    }

    get_inputs = cache(lambda: build_route_inputs(data, routes))

    def run_forecast(
        task: RouteTask, models: Mapping[str, Regressor], stage_out: OutputFolder
    ) -> None:
        task.run(data, get_inputs(), models, stage_out, seed, save_model=True)

    for stage, task, models in (
        ("demand", DEMAND_TASK, demand_models),
        ("fare", FARE_TASK, fare_models),
    ):
        try:
            out.once(stage, partial(run_forecast, task, models, out.subfolder(stage)))
        except TooFewRowsError as exc:
            log.warning("there are no %s models: %s", stage, exc)
            continue
        metrics_df = scores(
            filter_splits(out.read_table(f"{stage}/predictions"), TEST),
            dict.fromkeys(models, ACTUAL),
        )
        summaries[stage] = metrics_df.selectExpr(
            "model AS output", "row_count", "mae", "rmse", "r2"
        )

    stage_dfs = (
        summary_df.select(lit(stage).alias("stage"), "*")
        for stage, summary_df in summaries.items()
    )
    empty_df = create_local_df(spark, [], _RUN_SUMMARY_SCHEMA)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs, empty_df
    )
