"""Parse the numbered lines of monthly CSV files into typed trip records.

Column casing, order and availability vary by depot, so each line is parsed against its own file's
header. Lines are parsed without a shuffle; only the headers are sent between executors.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trunc,
    when,
)

from fareloom.functions import parsing
from fareloom.functions.numbers import total
from fareloom.operators.joins import join_lookup
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import METER_RECORD_SCHEMA, PICKUP_TIME
from fareloom.sources.tables import LOADED_LINES_DIR
from fareloom.study import MonthRange

LINE_KEY = ("file_name", "line_no")
ACCEPTED, REJECTED = "accepted", "rejected"

_NULL_VALUES = ("", "NaN")
_PARSERS = {
    "bigint": parsing.whole_number,
    "double": parsing.plain_decimal,
    "timestamp_ntz": parsing.wall_clock,
    "string": lambda text: when(~text.isin(*_NULL_VALUES), text),
}
_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
# Matches the content of a quoted field. Possessive quantifiers avoid backtracking and stack overflows on long values.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


class MissingMonthError(FileNotFoundError):
    """Raised when a requested month has no input file."""


def file_month(file_name: Column) -> Column:
    """Extract the month from a file name ending in '-MM.csv', or return null if it does not match."""
    return regexp_extract(file_name, rf"-({_MONTH_PATTERN})\.csv\z", 1).try_cast("int")


def select_months(
    lines: DataFrame, months: MonthRange | None, files: DataFrame | None = None
) -> DataFrame:
    """Filter lines to an inclusive range of file months, raising ``MissingMonthError`` if any month is missing.

    ``files`` is an optional table listing each ``file_name``. Pass it when it is cheaper to scan than ``lines``.
    """
    if months is None:
        return lines
    month_col = file_month(col("file_name"))
    file_names = (lines if files is None else files).select("file_name").distinct()
    available_months = {
        row[0] for row in file_names.select(month_col).distinct().collect()
    }
    if missing_months := [
        month
        for month in range(months[0], months[1] + 1)
        if month not in available_months
    ]:
        raise MissingMonthError(
            f"no trip file for month {', '.join(map(str, missing_months))}"
        )
    return lines.filter(month_col.between(*months))


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unterminated quoted field extends to the end of the line."""

    def unquote(field: Column) -> Column:
        content = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*+)')
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file header's field count (``width``) and the ``positions`` of the trip columns (-1 if missing)."""
    headers = lines.filter("line_no = 1").select(
        "file_name", split_fields(lower("line_text")).alias("names")
    )
    positions = transform(
        lit(METER_RECORD_SCHEMA.names), lambda name: array_position("names", name) - 1
    )
    return headers.select(
        "file_name",
        size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed columns. Rejected lines get a ``reason`` and retain their raw text."""
    parsed_lines = _parse(lines.filter("line_no <> 1"), read_headers(lines)).drop(
        "positions"
    )
    return parsed_lines.withColumn(
        "line_text", when(isnotnull("reason"), col("line_text"))
    )


def _parse(lines: DataFrame, headers: DataFrame) -> DataFrame:
    split_lines = join_lookup(lines, headers, "file_name").withColumn(
        "fields", split_fields(col("line_text"))
    )
    raw_values, typed_columns = [], {}
    reject_rules = {
        "no header": "width IS NULL",
        "wrong field count": "size(fields) <> width",
    }
    for index, field in enumerate(METER_RECORD_SCHEMA):
        raw_values.append(expr(f"get(fields, get(positions, {index}))"))
        typed_columns[field.name] = _PARSERS[field.dataType.simpleString()](
            get("texts", index)
        )
        reject_rules[f"bad {field.name}"] = (
            f"{field.name} IS NULL AND texts[{index}] NOT IN {_NULL_VALUES}"
        )
    typed_lines = split_lines.withColumn("texts", array(*raw_values)).withColumns(
        typed_columns
    )
    reason = coalesce(
        *(
            expr(f"if({condition}, '{message}', NULL)")
            for message, condition in reject_rules.items()
        )
    )
    # Use a generator to block predicate pushdown. Otherwise Spark pushes filters on the parsed columns
    # below the projections and repeats the parsing inside the filter, once per column.
    parsed_columns = inline(
        array(struct(*METER_RECORD_SCHEMA.names, reason.alias("reason")))
    )
    parsed_lines = typed_lines.select(
        *LINE_KEY, "line_text", "positions", parsed_columns
    )
    return parsed_lines.withColumn("file_month", file_month(col("file_name")))


def accepted_trips(parsed_lines: DataFrame) -> DataFrame:
    """Return successfully parsed trips with their source file and line. No business rules are applied."""
    return parsed_lines.filter(isnull("reason")).select(
        *LINE_KEY, "file_month", *METER_RECORD_SCHEMA.names
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason."""
    return parsed_lines.filter(isnotnull("reason")).select(
        *LINE_KEY, "file_month", "reason", "line_text"
    )


def audit_files(lines: DataFrame, header_repeats: bool = False) -> DataFrame:
    """Report each file's line count, rejected lines, missing columns, pickup time range and out-of-month trips.

    Set ``header_repeats`` if each header also appears once among its file's data lines, to exclude it from the counts.
    """
    is_data = col("line_no") != 1
    weight = when(is_data, 1).otherwise(-1 if header_repeats else 0)
    pickup_time = when(is_data & isnull("reason"), col(PICKUP_TIME))
    month_start = regexp_extract(
        "file_name", rf"(\d{{4}}-{_MONTH_PATTERN})\.csv\z", 1
    ).try_cast("date")
    num_missing_columns = len(METER_RECORD_SCHEMA) - coalesce(
        array_size(array_remove("positions", -1)), lit(0)
    )
    return (
        _parse(lines, read_headers(lines))
        .groupBy("file_name")
        .agg(
            F.sum(weight).alias("data_lines"),
            total(when(isnotnull("reason"), weight)).alias("rejected_lines"),
            F.max(num_missing_columns).alias("missing_columns"),
            F.min(pickup_time).alias("first_pickup"),
            F.max(pickup_time).alias("last_pickup"),
            count_if(trunc(pickup_time.cast("date"), "month") != month_start).alias(
                "misfiled_lines"
            ),
        )
    )


def load_months(parsed_lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Write parsed lines partitioned by ``status`` and ``file_month``, and return the full stored table.

    A single pass writes both the trip table (``status=accepted``) and the quarantine (``status=rejected``).
    Months present in the input are overwritten in both; other months are unchanged. If a load is interrupted
    during the partition swap, the next load completes that swap first.
    """
    lines_with_status = parsed_lines.withColumn(
        "status", when(isnull("reason"), ACCEPTED).otherwise(REJECTED)
    )
    staging_dir = f"_loads/{uuid.uuid4().hex}"
    lines_with_status.write.partitionBy("status", "file_month").parquet(
        out.path(staging_dir)
    )

    # A corrected month may have no rejected lines, but its old rejected partition must still be cleared.
    status_dirs = [f"status={status}" for status in (ACCEPTED, REJECTED)]
    month_dirs = {
        month_dir
        for status_dir in status_dirs
        for month_dir in out.children(f"{staging_dir}/{status_dir}")
    }
    partitions = [
        f"{status_dir}/{month_dir}"
        for month_dir in sorted(month_dirs)
        for status_dir in status_dirs
    ]
    replacements = {
        f"{LOADED_LINES_DIR}/{partition}": f"{staging_dir}/{partition}"
        for partition in partitions
    }
    out.replace_together(
        {
            target: source if out.exists(source) else None
            for target, source in replacements.items()
        }
    )
    return out.read_table(LOADED_LINES_DIR, lines_with_status.schema)
