"""Linear autoregressive models of hourly zone demand: backtests and multi-step forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    date_diff,
    element_at,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fareloom.functions import clock
from fareloom.ml.evaluation import error_metrics
from fareloom.ml.least_squares import (
    LeastSquares,
    linear_prediction,
    compute_moments_by_group,
)
from fareloom.operators.cells import DEMAND_LAGS, HOUR_SLOT
from fareloom.operators.joins import join_lookup
from fareloom.operators.series import with_row_lags, build_year_grid, zero_fill_grid
from fareloom.session import create_local_df


def backtest_by_month(
    history: DataFrame, year: int, min_train_cells: int = 100
) -> DataFrame:
    """Backtest each month from February to December, fitting on all earlier cells and reporting that month's errors.

    The first pass computes monthly moments, whose cumulative sums give all eleven fits. The second pass scores them.
    """
    hour = col("pickup_hour")
    month = when(clock.is_in_year(hour, year), F.month(hour)).otherwise(0)
    cells = history.filter(hour < clock.start_of_day(date(year + 1, 1, 1))).withColumn(
        "test_month", month
    )

    fits, train_moments = [], None
    for test_month, moments in sorted(
        compute_moments_by_group(
            cells, list(DEMAND_LAGS), "demand", col("test_month")
        ).items()
    ):
        if (
            test_month >= 2
            and train_moments is not None
            and train_moments.n >= min_train_cells
        ):
            fits.append((test_month, train_moments.n, train_moments.solve()))
        train_moments = moments if train_moments is None else train_moments + moments

    models = create_local_df(
        history.sparkSession,
        fits,
        "test_month int, train_cells bigint, coefficients array<double>",
    )
    prediction = linear_prediction(
        col("coefficients"), [col(lag) for lag in DEMAND_LAGS]
    )
    scored = join_lookup(cells, models, "test_month", "inner").withColumn(
        "prediction", prediction
    )
    metrics = error_metrics("demand", "prediction")
    return scored.groupBy("test_month", "train_cells").agg(
        count("*").alias("test_cells"),
        metrics["mae"].alias("mae"),
        metrics["rmse"].alias("rmse"),
    )


def forecast_new_years_day(zone_hours: DataFrame, year: int) -> DataFrame:
    """Forecast each zone's demand for the 24 hours after ``year``, using one model fitted on all zones' hourly series.

    The daily and weekly lags are known for all 24 hours. The one-hour lag is the previous prediction,
    so each zone is forecast recursively with a 24-step array aggregate within a single row.
    """
    observed = zone_hours.select("pulocationid", *HOUR_SLOT, "demand")
    forecast_start = clock.start_of_day(date(year + 1, 1, 1))
    hours_to_year_end = date_diff(
        forecast_start.cast("date"), "pickup_date"
    ) * clock.HOURS_PER_DAY - col("pickup_hr")
    grid = build_year_grid(observed.select("pulocationid").distinct(), year)
    series = zero_fill_grid(grid, observed).withColumn("step", -hours_to_year_end)
    model = LeastSquares(list(DEMAND_LAGS), "demand").fit(
        with_row_lags(series, ["pulocationid"], "step", DEMAND_LAGS)
    )

    # A six-day lag on the last observed day is the weekly lag for the same hour of the forecast day.
    lags = {"six_days_ago": ("demand", clock.HOURS_PER_WEEK - clock.HOURS_PER_DAY)}
    last_week = with_row_lags(
        series.filter(col("step") >= -clock.HOURS_PER_WEEK),
        ["pulocationid"],
        "step",
        lags,
    )
    last_day_by_zone = (
        last_week.filter(col("step") >= -clock.HOURS_PER_DAY)
        .groupBy("pulocationid")
        .agg(
            sort_array(collect_list(struct("step", "demand", "six_days_ago"))).alias(
                "last_day"
            )
        )
    )

    def append_forecast(forecasts: Column, previous_day: Column) -> Column:
        lag_features = [
            element_at(forecasts, -1),
            previous_day["demand"],
            previous_day["six_days_ago"],
        ]
        return array_append(
            forecasts,
            greatest(
                linear_prediction(list(model.terms.values()), lag_features), lit(0.0)
            ),
        )

    initial_demand = array(element_at("last_day", -1)["demand"].cast("double"))
    steps = posexplode(aggregate("last_day", initial_demand, append_forecast)).alias(
        "horizon", "predicted_demand"
    )
    forecast_hour = clock.timestamp_at_hour(forecast_start, col("horizon") - 1).alias(
        "forecast_hour"
    )
    forecasts = last_day_by_zone.select("pulocationid", steps).filter("horizon > 0")
    return forecasts.select(
        "pulocationid", forecast_hour, "horizon", "predicted_demand"
    )
