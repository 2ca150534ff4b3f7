"""Study configuration shared by all jobs."""

from dataclasses import dataclass
from datetime import date

MonthRange = tuple[int, int]


@dataclass(frozen=True)
class Study:
    """Configuration for trip selection and the train/test split.

    Attributes:
        year: The pickup year covered by the route tables and calendar grids.
        borough: The pickup borough to analyze.
        months: An inclusive range of monthly files to read, or None for all. A file may contain trips
            from other months, so this filters source files, not pickup dates.
        cutoff: For time-based splits, pickups before this date form the training set and the rest the test set.
        split_routes_by_time: Also split route aggregates at the cutoff instead of randomly. A random split leaks
            the days around each test row into training, so it overstates forecast accuracy.
        training_shards: The number of random shards for a model's training data. If None, it is derived
            from the row count, so results do not depend on cluster size.
    """

    year: int = 2024
    borough: str = "Manhattan"
    months: MonthRange | None = None
    cutoff: date = date(2024, 11, 1)
    split_routes_by_time: bool = False
    training_shards: int | None = None

    def __post_init__(self) -> None:
        if self.months is not None and not 1 <= self.months[0] <= self.months[1] <= 12:
            raise ValueError(
                f"months must be an ascending range within 1-12, not {self.months}"
            )
