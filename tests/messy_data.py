"""Generate a small dataset with data quality issues. All values, including the corrupt ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.sources import schemas

NAN = float("nan")

ZONES = [
    (1, "Manhattan", "Alder Square", "Core"),
    (2, "Manhattan", "birch Row", "Core"),
    (3, "Manhattan", "Alder Square", "N/A"),
    (4, "Manhattan", "N/A", "Core"),
    (5, "Manhattan", 'Île "Verte", Lower', None),
    (6, "Manhattan", None, "Core"),
    (7, "Manhattan", "Never Visited", "Core"),
    (8, "Eastmark", "Gull Airport", "Air"),
    (9, "Eastmark", "Gull Airport Road", "Outer"),
    (10, "N/A", "N/A", "N/A"),
    (11, None, "Lost Airport", "Air"),
    (12, "manhattan", "Lower Case", "Core"),
]

HOLIDAYS = [
    ("01/02/2024", "Quay Day", "National"),
    ("10/03/2024", "Clock Day", "Not a holiday"),
    ("05/11/2024", "Ballot Day", "Government"),
    ("25/12/2031", "Far Day", "National"),
    ("31/02/2024", "No Such Day", "National"),
    ("2/3/2024", "Short Day", "National"),
    ("2024-03-04", "Backward Day", "Regional"),
]


def make_trip(pickup: datetime, minutes: float = 10, **overrides) -> dict:
    """Build a default meter record with optional field overrides."""
    record = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "airport_fee": 0.0,
        "file_month": pickup.month,
    }
    return record | overrides


def write_table(data_dir: Path, name: str, rows: list) -> None:
    """Write rows (dicts or tuples) to Parquet using the named input table's schema."""
    schema = to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def write_empty_tables(data_dir: Path) -> str:
    for name in schemas.TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_messy_tables(data_dir: Path, **overrides: list) -> str:
    """Write all input tables. Keyword arguments override the rows of individual tables."""
    tables = {
        "trips": generate_messy_trips(),
        "trip_lines": generate_messy_lines(),
        "zones": ZONES,
        "zone_shapes": [
            (1, "Manhattan", "Alder Square", b"\x01\x03"),
            (2, "Manhattan", "Alder Square", None),
            (3, "Manhattan", "Birch Row", b"\x00"),
            (4, "Manhattan", None, b""),
            (5, "Manhattan", "N/A", b"\xff"),
            (6, "Eastmark", "Gull Airport", b"\x02"),
        ],
        "weather_reports": _generate_weather_reports(),
        "weather_payloads": generate_messy_payloads(),
        "holidays": HOLIDAYS,
        "providers": [(1, "First Meters, Ltd"), (2, "Second Meters")],
        "rate_codes": [(1, "Metered"), (99, "Not recorded")],
    }
    for name, rows in (tables | overrides).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def _generate_random_trip(rng: random.Random) -> dict:
    window_start = rng.choice(
        [
            datetime(2024, 1, 30),
            datetime(2024, 2, 27),
            datetime(2024, 3, 8),
            datetime(2024, 10, 28),
        ]
    )
    start, days = rng.choice(
        [(window_start, 9), (datetime(2023, 12, 29), 372), (datetime(2024, 12, 24), 9)]
    )
    pickup = start + timedelta(seconds=rng.randrange(days * 86_400))
    miles = round(rng.lognormvariate(0.7, 0.7), 2)
    seconds = int(miles * rng.uniform(150, 330)) + 60
    fare = round(3 + 2.5 * miles + seconds / 150 + rng.uniform(0, 1), 2)
    payment_type = rng.choice([0, 1, 1, 1, 2, 2, 3, 6, 9, -1])
    tip = round(fare * rng.uniform(0, 0.3), 2) if payment_type == 1 else 0.0
    return make_trip(
        pickup,
        seconds / 60,
        vendorid=rng.choice([1, 2, 2, 5]),
        passenger_count=float(rng.randrange(5)),
        trip_distance=miles,
        ratecodeid=rng.choice([1, 1, 99, 7]),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "y", " N", ""]),
        pulocationid=rng.choice([1, 1, 1, 1, 2, 2, 2, 3, 4, 4, 5, 6, 8, 12, 404]),
        dolocationid=rng.choice([1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 404]),
        payment_type=payment_type,
        fare_amount=fare,
        extra=rng.choice([0.0, -0.0, 1.25, -1.25]),
        tip_amount=tip,
        total_amount=round(fare + tip + 1.5, 2),
        file_month=min(12, pickup.month + rng.choice([0, 0, 0, 0, 1, 3])),
    )


def generate_messy_trips(count: int = 4000) -> list[dict]:
    """Generate trips with nulls, NaN, refunds and boundary values. A third of the rows are duplicates of one trip."""
    rng = random.Random(7)
    trips = [_generate_random_trip(rng) for _ in range(count)]
    for record in trips:
        for column in schemas.METER_RECORD_SCHEMA.names:
            if rng.random() < 0.02:
                value = record[column]
                record[column] = (
                    rng.choice([None, NAN, -value, 0.0])
                    if isinstance(value, float)
                    else None
                )
    noon = datetime(2024, 6, 3, 12)
    edge_cases = [
        make_trip(datetime(2023, 12, 31, 23, 59, 59)),
        make_trip(datetime(2024, 1, 1)),
        make_trip(datetime(2024, 3, 10, 1, 30), 60),
        make_trip(datetime(2024, 3, 10, 2, 30), 0.125),
        make_trip(datetime(2024, 10, 31, 23, 59, 59, 999_999)),
        make_trip(datetime(2024, 11, 1), pulocationid=11, dolocationid=7),
        make_trip(datetime(2024, 11, 3, 0, 30), 120),
        make_trip(datetime(2025, 1, 1)),
        make_trip(datetime(2088, 5, 5)),
        make_trip(noon, 0),
        make_trip(noon, -5),
        make_trip(noon, 300),
        make_trip(noon, trip_distance=100.0),
        make_trip(noon, trip_distance=54_321.0),
        make_trip(noon, fare_amount=500.0),
        make_trip(noon, total_amount=500.0),
    ]
    return trips + edge_cases + [make_trip(datetime(2024, 2, 29, 8, 15))] * (count // 2)


def format_csv_line(record: dict, columns: list[str]) -> str:
    return ",".join(
        "" if record.get(column) is None else str(record[column]) for column in columns
    )


def generate_messy_files() -> dict[str, list[str]]:
    """Return a mapping of CSV file names to their lines, header first."""
    rng = random.Random(11)
    standard_columns = schemas.METER_RECORD_SCHEMA.names
    drifted_columns = ["remarks", *reversed(standard_columns[:-1])]
    base_trip = make_trip(datetime(2024, 1, 9, 7, 5))
    edge_cases = [
        {
            "vendorid": "2.0",
            "passenger_count": "NaN",
            "extra": '""',
            "fare_amount": '"12.5"',
        },
        {
            "fare_amount": "-3.5",
            "store_and_fwd_flag": '"a ""b"", c"',
            "pulocationid": "9007199254740993",
        },
        {
            "tpep_pickup_datetime": "2024-03-10 02:30:00",
            "tpep_dropoff_datetime": "2024-03-10 02:45:00",
        },
        {"vendorid": "2.5"},
        {"vendorid": "99999999999999999999"},
        {"fare_amount": " 12.5"},
        {"fare_amount": "1e3"},
        {"fare_amount": "12.5d"},
        {"tip_amount": "Infinity"},
        {"tpep_pickup_datetime": "2024-02-30 10:15:00"},
        {"tpep_pickup_datetime": "2024-01-09"},
        {"tpep_dropoff_datetime": "2024-01-09 24:00:00"},
        {"store_and_fwd_flag": '"never closed'},
    ]
    remarks = [
        '"left, then ""right"""',
        "plain",
        'a 6" nail',
        '"' + 'long, ""very"" long; ' * 800 + '"',
        "",
    ]

    def generate_lines(count: int, columns: list[str]) -> list[str]:
        return [
            format_csv_line(
                _generate_random_trip(rng) | {"remarks": rng.choice(remarks)}, columns
            )
            for _ in range(count)
        ]

    return {
        "north/trips_2024-01.csv": [
            ",".join(f'"{column.upper()}"' for column in standard_columns),
            *generate_lines(120, standard_columns),
            *(
                format_csv_line(base_trip | overrides, standard_columns)
                for overrides in edge_cases
            ),
            *[
                "",
                ",".join(standard_columns),
                format_csv_line(base_trip, standard_columns) + ",",
                format_csv_line(base_trip, standard_columns[:5]),
            ],
            *[format_csv_line(base_trip, standard_columns)] * 2,
        ],
        "south side+1/trips_2024-01.csv": [
            "," + ",".join(standard_columns),
            *generate_lines(40, ["", *standard_columns]),
        ],
        "north/trips_2024-02.csv": [
            ",".join(drifted_columns),
            *generate_lines(120, drifted_columns),
        ],
        "north/trips_2024-04.csv": [",".join(standard_columns)],
        "extra.csv": [
            ",".join(standard_columns),
            *generate_lines(20, standard_columns),
        ],
    }


def write_csv_files(
    csv_dir: Path, files: dict[str, list[str]], newline: str = "\n"
) -> str:
    for name, lines in files.items():
        (csv_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (csv_dir / name).write_bytes("".join(line + newline for line in lines).encode())
    return str(csv_dir)


def enumerate_file_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def generate_messy_lines() -> list[tuple]:
    headerless_line = (
        "north/trips_2024-05.csv",
        7,
        format_csv_line(
            make_trip(datetime(2024, 5, 1)), schemas.METER_RECORD_SCHEMA.names
        ),
    )
    return [*enumerate_file_lines(generate_messy_files()), headerless_line]


def _generate_weather_reports() -> list[tuple]:
    rng = random.Random(3)

    def generate_measurement(low: int, high: int) -> str | None:
        return rng.choice(
            [str(rng.randint(low, high))] * 6
            + ["0.25", "T", "M", None, " 4", "1e1", "t"]
        )

    days = [
        (date(2024, 1, 1) + timedelta(offset)).isoformat()
        for offset in range(366)
        if offset % 29 != 2
    ]
    reports = [
        (
            day,
            rng.choice(["CITY", "SPARE"]),
            *(
                generate_measurement(-5, 95),
                generate_measurement(0, 2),
                generate_measurement(0, 3),
            ),
            "M" if day in (days[0], days[-1]) else generate_measurement(3, 30),
            *(generate_measurement(0, 45), generate_measurement(0, 10)),
            rng.choice([None, "M", "1", "138", "26", "5X", ""]),
        )
        for day in [*days, "2024-02-30", "2024-1-5", "yesterday"]
    ]
    rng.shuffle(reports)
    return reports


def generate_messy_payloads() -> list[tuple]:
    def make_response(*records) -> str:
        return json.dumps({"results": list(records)})

    def make_report(station: str | None, day: int, wind, **extra_fields) -> dict:
        return {
            "station": station,
            "valid": f"2024-03-{day:02d}",
            "max_smph": wind,
            "link": "x",
        } | extra_fields

    earlier = datetime(2024, 4, 1)
    later = datetime(2024, 4, 2)
    series = [
        make_report("A", day, wind)
        for day, wind in zip([1, 2, 3, 9, 10, 11], ["M", 1, None, "M", "7", "M"])
    ]
    payloads = [
        (
            later,
            make_response(
                *series,
                make_report("a", 1, "T", precip=0.00001, high=-3.5, wxcodes="18"),
                make_report("C", 1, "M"),
            ),
        ),
        (
            earlier,
            make_response(
                make_report("A", 2, 99),
                make_report("B", 1, 1),
                make_report("B", 1, 2, snow="T", gust_smph="calm", cloud_ss=True),
            ),
        ),
        (
            earlier,
            make_response(
                make_report("B", 2, 3, high=50),
                {"station": "B", "valid": "2024-04-01", "max_smph": 8},
            ),
        ),
        (
            earlier,
            make_response(
                make_report("B", 2, 4),
                17,
                None,
                make_report(None, 3, 5),
                make_report("B", 32, 5),
                {"station": "B", "valid": "M"},
            ),
        ),
        (later, make_response(make_report("D", 1, 1), make_report("D", 2, 2))[:-20]),
        (later, make_response(make_report("E", 1, 1)) + " and more"),
        (later, f"[{make_response(make_report('F', 1, 1))}]"),
        (later, json.dumps({"results": make_report("G", 1, 1)})),
        *[
            (later, body)
            for body in (
                None,
                "",
                "<html>busy</html>",
                '{"error": "no such station"}',
                make_response(),
            )
        ],
    ]
    return [(payload_id, *payload) for payload_id, payload in enumerate(payloads)]
