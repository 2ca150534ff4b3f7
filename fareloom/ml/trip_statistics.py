"""Aggregate trip features by pickup zone and time, computed from training trips only."""

from pyspark.ml import Estimator
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, isnotnull, lit, when

from fareloom.functions.clock import DAY_PARTS
from fareloom.ml.base import JsonStateModel
from fareloom.ml.imputing import ImputerModel, MedianImputer
from fareloom.operators.joins import join_lookup
from fareloom.sources.storage import materialize

ZONE_AND_HOUR = ("pulocationid", "pickup_hour")
STATISTICS = ("avg_distance_zone", "trip_count_zone", "avg_fare_time_train")


def _lookup_time_of_day_fare(fares: list[float | None]) -> Column:
    return get(lit(fares).cast("array<double>"), "time_of_day_code")


class TripStatisticsModel(JsonStateModel):
    """Adds the mean distance and trip count by pickup zone and hour, and the mean fare by time of day.

    Unmatched trips are imputed with the statistic's median over the training trips. The zone statistics
    are kept as a DataFrame and saved as Parquet in the model directory.
    """

    zone_statistics: DataFrame | None = None

    def _transform(self, trips: DataFrame) -> DataFrame:
        enriched_df = join_lookup(trips, self.zone_statistics, ZONE_AND_HOUR)
        enriched_df = enriched_df.withColumn(
            "avg_fare_time_train", _lookup_time_of_day_fare(self.learned["fares"])
        )
        return ImputerModel(self.learned["medians"]).transform(enriched_df)

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.zone_statistics.write.parquet(f"{path}/zone_statistics")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TripStatisticsModel:
        model = super().load(path)
        model.zone_statistics = self.sparkSession.read.parquet(
            f"{path}/zone_statistics"
        )
        return model


class TripStatistics(Estimator):
    """Computes the trip statistics and their medians in one pass. ``fallback`` is used when there is no median."""

    def __init__(self, fallback: float | None = None) -> None:
        super().__init__()
        self.fallback = fallback

    def _fit(self, trips: DataFrame) -> TripStatisticsModel:
        agg_df = trips.groupBy(*ZONE_AND_HOUR, "time_of_day_code").agg(
            count("*").alias("trips"),
            avg("trip_distance").alias("distance"),
            F.sum("fare_amount").alias("fares"),
        )
        agg_df = materialize(agg_df, "trip-statistics")
        mean_fare_by_code = dict(
            agg_df.groupBy("time_of_day_code")
            .agg(F.sum("fares") / F.sum("trips"))
            .collect()
        )
        fares = [mean_fare_by_code.get(code) for code in range(len(DAY_PARTS))]

        has_zone = isnotnull("pulocationid")
        stats_df = agg_df.withColumns(
            {
                "avg_distance_zone": when(has_zone, col("distance")),
                "trip_count_zone": when(has_zone, col("trips").cast("double")),
                "avg_fare_time_train": _lookup_time_of_day_fare(fares),
            }
        )
        medians = (
            MedianImputer(STATISTICS, self.fallback, weight="trips")
            .fit(stats_df)
            .learned
        )
        model = TripStatisticsModel({"fares": fares, "medians": medians})
        model.zone_statistics = stats_df.filter(has_zone).select(
            *ZONE_AND_HOUR, "avg_distance_zone", "trip_count_zone"
        )
        return model
