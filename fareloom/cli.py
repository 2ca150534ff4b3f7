"""Command-line interface to list and run jobs, import raw files, score new files and watch directories."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from fareloom.catalog import discover_jobs
from fareloom.plans.data import TripData
from fareloom.plans.loading import import_raw_files
from fareloom.plans.trip_forecasts import score_lines
from fareloom.session import build_session
from fareloom.sources.output import OutputFolder
from fareloom.sources.text_lines import read_csv_lines, steady_scans
from fareloom.streaming.live import (
    CleanTripLog,
    FareScoring,
    RouteFeatures,
    TopRoutes,
    ZoneHourDemand,
)
from fareloom.streaming.watch import watch_csv_files, watch_trips
from fareloom.study import MonthRange, Study

TRIP_STREAMS = {
    "zone_hour_demand": ZoneHourDemand,
    "route_features": RouteFeatures,
    "top_routes": TopRoutes,
    "fare_scoring": FareScoring,
}
CSV_STREAM = "trip_files"

# Job-specific options of the 'run' command, mapping each job parameter to its CLI flag.
JOB_OPTIONS = {"csv_dir": "--csv", "seed": "--seed", "keys": "--keys", "zone": "--zone"}


def month_range(text: str) -> MonthRange:
    """Parse '3' or '1-3' into an inclusive range of months."""
    first, _, last = text.partition("-")
    return Study(months=(int(first), int(last or first))).months


def _build_study(args: argparse.Namespace) -> Study:
    return Study(
        args.year,
        args.borough,
        args.months,
        args.cutoff,
        args.split_by_time,
        args.shards,
    )


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(args, name)
        for name in JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if unsupported_flags := [
        JOB_OPTIONS[name] for name in job_kwargs if name not in job_params
    ]:
        raise SystemExit(f"{args.job} does not take {', '.join(unsupported_flags)}")
    common_kwargs = {
        name: value
        for name, value in {"study": _build_study(args), "out_dir": args.out}.items()
        if name in job_params
    }

    spark = build_session(args.job)
    result = job(spark, args.data, **common_kwargs, **job_kwargs)
    if args.out:
        result = OutputFolder(spark, args.out).write_table("result", result)
    result.show(truncate=40)


def _import_files(args: argparse.Namespace) -> None:
    sources = (args.csv_dir, args.zones, args.weather, args.station, args.holidays)
    import_raw_files(build_session(), args.data, *sources, study=_build_study(args))


def _score_csv(args: argparse.Namespace) -> None:
    spark = build_session()
    with steady_scans(spark):
        score_lines(read_csv_lines(spark, args.csv_dir), args.model, args.out).show(
            truncate=40
        )


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session(args.stream)
    data = TripData(spark, args.data, _build_study(args))
    out = OutputFolder(spark, args.out)
    if args.stream == CSV_STREAM:
        job = CleanTripLog(data, out, args.arrivals)
        read_stream = watch_csv_files
    else:
        job = TRIP_STREAMS[args.stream](data, out)
        read_stream = watch_trips
    stream = read_stream(spark, args.arrivals, args.files_per_batch)
    if args.once:
        job.catch_up(stream)
        job.current().show(truncate=40)
    else:
        job.start(stream).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    study_parser = argparse.ArgumentParser(add_help=False)
    study_parser.add_argument("--data", required=True, help="folder of input tables")
    study_parser.add_argument("--year", type=int, default=Study.year)
    study_parser.add_argument("--borough", default=Study.borough)
    study_parser.add_argument(
        "--months",
        type=month_range,
        help="monthly files to read, such as 1-3 (default: all)",
    )
    study_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=Study.cutoff,
        help="first day of the test period",
    )
    study_parser.add_argument(
        "--split-by-time",
        action="store_true",
        help="test route models after the cut-off",
    )
    study_parser.add_argument(
        "--shards",
        type=int,
        help="parts to deal training rows into (default: by their number)",
    )

    parser = argparse.ArgumentParser(
        prog="fareloom", description="Demand and fare analytics for cab trips."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        action=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[study_parser], help="run a job and show its first rows"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--out", help="folder for the job's own outputs and its 'result' table"
    )
    run_parser.add_argument(
        "--csv", dest="csv_dir", help="read trip CSV files from this folder"
    )
    run_parser.add_argument("--seed", type=int)
    run_parser.add_argument("--keys", nargs="+", help="columns to group by")
    run_parser.add_argument(
        "--zone", type=int, help="zone id whose test series to export"
    )
    run_parser.set_defaults(action=_run_job)

    import_parser = subparsers.add_parser(
        "import", parents=[study_parser], help="build the input tables from raw files"
    )
    import_parser.add_argument(
        "--csv", dest="csv_dir", required=True, help="folder of monthly trip files"
    )
    import_parser.add_argument("--zones", required=True, help="zone lookup CSV file")
    import_parser.add_argument(
        "--weather", required=True, help="saved weather response, or a folder of them"
    )
    import_parser.add_argument(
        "--station", required=True, help="the city's weather station"
    )
    import_parser.add_argument(
        "--holidays", help="holiday CSV file (default: New York 2024)"
    )
    import_parser.set_defaults(action=_import_files)

    score_parser = subparsers.add_parser(
        "score", help="score trip CSV files with a saved fare model"
    )
    score_parser.add_argument(
        "--model", required=True, help="output folder of score_trip_files"
    )
    score_parser.add_argument("--csv", dest="csv_dir", required=True)
    score_parser.add_argument("--out", required=True)
    score_parser.set_defaults(action=_score_csv)

    watch_parser = subparsers.add_parser(
        "watch", parents=[study_parser], help="keep a result current while files arrive"
    )
    watch_parser.add_argument("stream", choices=[*TRIP_STREAMS, CSV_STREAM])
    watch_parser.add_argument(
        "--arrivals",
        required=True,
        help="folder of Parquet trips, or of CSV files for trip_files",
    )
    watch_parser.add_argument("--out", required=True)
    watch_parser.add_argument("--files-per-batch", type=int)
    watch_parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    watch_parser.set_defaults(action=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    args.action(args)
