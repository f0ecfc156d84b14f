"""Command-line interface with one subcommand per job, for use by a scheduler. Failed jobs exit with a non-zero code."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.defaults import SEED
from userlake.generation.users import DAILY_BATCH_SIZE
from userlake.generation.word_lists import WordLists
from userlake.matching.identity import resolve_identities
from userlake.models.forecast import forecast_signups
from userlake.models.imputation import impute_salaries
from userlake.models.synthesis import (
    FITTED_DISTRIBUTIONS,
    fit_distributions,
    synthesize_users,
)
from userlake.plans import api_delivery, current_users, daily_landing, etl, increments
from userlake.plans.dashboard import publish_dashboard, publish_response_dashboard
from userlake.plans.history import write_user_history
from userlake.plans.inferred_etl import run_inferred_etl
from userlake.plans.landing_ingest import ingest_landed_files
from userlake.plans.quarantine import load_validated
from userlake.plans.silver import SILVER
from userlake.registry import QUERIES
from userlake.session import build_session
from userlake.sources.api_json import read_json_files
from userlake.sources.catalog import SILVER_TABLE, register_table
from userlake.sources.lake import Lake
from userlake.sources.landing import LandingArea
from userlake.sources.tables import (
    create_file_stream_reader,
    read_path,
    read_parquet_stream,
)
from userlake.streaming import figures, ingest

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

STREAMS = {
    "silver-etl": ingest.SilverEtl,
    "latest-users": ingest.LatestUsers,
    "record-dedup": ingest.RecordDedup,
    "landing-ingest": ingest.LandingIngest,
    "city-stats": figures.CityStats,
    "five-minute-kpis": figures.PeriodKpis,
    "monthly-signups": figures.MonthlySignups,
    "failure-bursts": figures.FailureBursts,
}


def _input_option(table: str) -> dict[str, object]:
    return {
        "required": True,
        "metavar": "PATH",
        "help": f"Parquet data with the columns of {table}",
    }


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--records": _input_option("raw_users"),
    "--responses": _input_option("api_responses"),
    "--requests": _input_option("api_requests"),
    "--runs": _input_option("daily_runs"),
    "--users": _input_option("daily_users"),
    "--files": _input_option("landing_files"),
    "--batches": _input_option("daily_batches") | {"required": False},
    "--json": {
        "choices": ["arrays", "lines"],
        "help": "--responses names JSON files of this layout instead",
    },
    "--csv": {
        "action": "store_true",
        "help": "the input is the root of a landing area instead of Parquet data",
    },
    "--lists": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds vocabulary.parquet and cities.parquet",
    },
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the input tables as <table>.parquet",
    },
    "--source": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the stream's Parquet files arrive",
    },
    "--destination": {
        "required": True,
        "metavar": "FOLDER",
        "help": "root under which the job writes",
    },
    "--location": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds the table's files",
    },
    "--format": {"default": "parquet", "help": "table format (default: %(default)s)"},
    "--stage": {
        "default": SILVER,
        "help": "the stage to replace (default: %(default)s)",
    },
    "--database": {"required": True, "help": "created if it is absent"},
    "--table": {"default": SILVER_TABLE, "help": "default: %(default)s"},
    "--days": _DATE_OPTION
    | {"nargs": "+", "help": "default: all days of --batches, or else today"},
    "--as-of": _DATE_OPTION
    | {"help": "the day on which tenure is measured (default: today)"},
    "--cutoff": _DATE_OPTION
    | {"required": True, "help": "the first day that the model does not learn from"},
    "--n-users": {
        "type": int,
        "default": DAILY_BATCH_SIZE,
        "help": "size of a day without --batches",
    },
    "--seed": {"type": int, "default": SEED, "help": "default: %(default)s"},
    "--strict": {"action": "store_true", "help": "abort if any response is rejected"},
    "--strict-dates": {
        "action": "store_true",
        "help": "abort if any sign-up time is unreadable",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "keep every field that the responses hold",
    },
    "--interval": {
        "help": "keep running and look for new files this often, e.g. '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of those below",
    },
}

_RESPONSE_OPTIONS = ("--responses", "--json", "--destination", "--strict")

# Maps each command to its handler and options. Options joined by "|" form a required mutually exclusive group.
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.json:
        return read_json_files(spark, args.responses, lines=args.json == "lines")
    return read_path(spark, args.responses, "api_responses")


def _read_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_path(spark, args.records, "raw_users")


@_register_command(
    "land", "--lists", "--destination", "--days", "--batches", "--n-users", "--seed"
)
def _land_daily_users(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic users for each day and write them to the landing area as CSV."""
    if args.batches:
        batches = read_path(spark, args.batches, "daily_batches")
    else:
        run_dates = F.explode(
            F.array_distinct(F.lit(args.days or [datetime.now(UTC).date()]))
        )
        batches = daily_landing.build_daily_batches(
            spark.range(1).select(run_dates.alias("run_date")), args.n_users
        )
    word_lists = WordLists.load(spark, args.lists)
    landing_area = LandingArea(spark, args.destination)
    print(
        *daily_landing.land_batches(
            batches, word_lists, landing_area, args.days, args.seed
        ).values(),
        sep="\n",
    )


@_register_command("upload", "--runs", "--users", "--destination")
def _upload_daily_users(spark: SparkSession, args: Arguments) -> None:
    """Upload users from completed daily runs to the landing area, keeping the latest upload per day."""
    runs = read_path(spark, args.runs, "daily_runs")
    users = read_path(spark, args.users, "daily_users")
    print(
        *daily_landing.upload_runs(
            runs, users, LandingArea(spark, args.destination)
        ).values(),
        sep="\n",
    )


@_register_command("backfill", "--runs", "--lists", "--destination", "--seed")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the landing area with synthetic users for missing scheduled days."""
    runs = read_path(spark, args.runs, "daily_runs")
    word_lists = WordLists.load(spark, args.lists)
    print(
        *daily_landing.backfill(
            runs, word_lists, LandingArea(spark, args.destination), args.seed
        ).values(),
        sep="\n",
    )


@_register_command("export-csv", "--users", "--destination")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Export each daily run's users as CSV."""
    daily_landing.export_runs(
        read_path(spark, args.users, "daily_users"), args.destination
    )


@_register_command("ingest-csv", "--files", "--csv", "--destination")
def _ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Load landed CSV files into a typed table partitioned by day."""
    files = (
        LandingArea(spark, args.files).files()
        if args.csv
        else read_path(spark, args.files, "landing_files")
    )
    ingest_landed_files(files, Lake(spark, args.destination))


@_register_command(
    "answer-requests", "--requests", "--lists", "--destination", "--seed"
)
def _answer_requests(spark: SparkSession, args: Arguments) -> None:
    """Respond to pending API requests with JSON arrays of synthetic users."""
    requests = read_path(spark, args.requests, "api_requests")
    word_lists = WordLists.load(spark, args.lists)
    api_delivery.generate_responses(
        requests, word_lists, Lake(spark, args.destination), args.seed
    )


@_register_command("ingest-json", *_RESPONSE_OPTIONS)
def _ingest_json(spark: SparkSession, args: Arguments) -> None:
    """Ingest API response records into the raw stage without cleaning them."""
    etl.ingest_responses(
        _read_responses(spark, args), Lake(spark, args.destination), args.strict
    )


@_register_command(
    "etl",
    *_RESPONSE_OPTIONS,
    "--stage",
    "--as-of",
    "--format",
    "--strict-dates",
    "--infer-schema",
)
def _etl(spark: SparkSession, args: Arguments) -> None:
    """Clean and enrich API response records and overwrite the silver stage."""
    etl_fn = run_inferred_etl if args.infer_schema else etl.run_etl
    lake = Lake(spark, args.destination, args.format)
    etl_fn(
        _read_responses(spark, args),
        lake,
        args.stage,
        args.as_of,
        args.strict,
        args.strict_dates,
    )


@_register_command("register", "--database", "--location", "--table", "--format")
def _register_table(spark: SparkSession, args: Arguments) -> None:
    """Register a directory as an external table."""
    print(register_table(spark, args.database, args.location, args.table, args.format))


@_register_command(
    "publish-silver", "--records", "--destination", "--database", "--as-of", "--format"
)
def _publish_silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the silver table from the raw records and register it in the catalog."""
    etl.publish_silver(
        _read_records(spark, args),
        Lake(spark, args.destination, args.format),
        args.database,
        args.as_of,
    )


@_register_command(
    "api-to-catalog", *_RESPONSE_OPTIONS, "--database", "--as-of", "--format"
)
def _api_to_catalog(spark: SparkSession, args: Arguments) -> None:
    """Run the ETL, register the silver table and write a summary by state and salary band."""
    lake = Lake(spark, args.destination, args.format)
    etl.run_api_to_catalog(
        _read_responses(spark, args), lake, args.database, args.as_of, args.strict
    )


@_register_command(
    "dashboard", "--records|--responses", "--json", "--destination", "--strict-dates"
)
def _publish_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard tables from raw records or directly from API responses."""
    if args.responses:
        publish_response_dashboard(
            _read_responses(spark, args),
            Lake(spark, args.destination),
            args.strict_dates,
        )
    else:
        publish_dashboard(
            args.records, Lake(spark, args.destination), args.strict_dates
        )


@_register_command("validate", "--records", "--destination", "--as-of")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Load valid raw records into silver and quarantine invalid ones."""
    load_validated(
        _read_records(spark, args), Lake(spark, args.destination), args.as_of
    )


@_register_command("load-increments", "--records", "--destination", "--as-of")
def _load_increments(spark: SparkSession, args: Arguments) -> None:
    """Append new raw records to the silver history exactly once."""
    increments.load_silver_increments(
        args.records, Lake(spark, args.destination), args.as_of
    )


@_register_command("refresh-city-stats", "--records", "--destination")
def _refresh_city_stats(spark: SparkSession, args: Arguments) -> None:
    """Update the city statistics of current users from newly arrived raw records."""
    increments.refresh_city_stats(args.records, Lake(spark, args.destination))


@_register_command("upsert", "--records", "--responses", "--json", "--destination")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert API responses into the current users table, seeding it from raw records on the first run."""
    lake = Lake(spark, args.destination)
    current_users.seed_current_users(_read_records(spark, args), lake)
    current_users.merge_responses(_read_responses(spark, args), lake)


@_register_command("history", "--records", "--destination")
def _build_user_history(spark: SparkSession, args: Arguments) -> None:
    """Write the change history of each user's email, city and salary."""
    write_user_history(_read_records(spark, args), Lake(spark, args.destination))


@_register_command("resolve-identities", "--records", "--destination")
def _resolve_identities(spark: SparkSession, args: Arguments) -> None:
    """Write the account-to-person mapping and each person's golden record."""
    resolve_identities(_read_records(spark, args), Lake(spark, args.destination))


@_register_command("impute-salaries", "--records", "--destination", "--cutoff")
def _impute_salaries(spark: SparkSession, args: Arguments) -> None:
    """Write a predicted salary for every record, along with the model's test errors."""
    lake = Lake(spark, args.destination)
    cutoff = datetime.combine(args.cutoff, datetime.min.time(), UTC)
    lake.replace(
        "predicted_salaries", impute_salaries(_read_records(spark, args), lake, cutoff)
    )


@_register_command("forecast", "--records", "--destination", "--cutoff")
def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Write a four-week sign-up forecast for each state."""
    Lake(spark, args.destination).replace(
        "signup_forecast", forecast_signups(_read_records(spark, args), args.cutoff)
    )


@_register_command("synthesize", "--records", "--destination", "--seed")
def _synthesize(spark: SparkSession, args: Arguments) -> None:
    """Write distributions fitted to the raw records and synthetic users sampled from them."""
    lake = Lake(spark, args.destination)
    distributions = lake.publish(
        FITTED_DISTRIBUTIONS, fit_distributions(_read_records(spark, args))
    )
    lake.replace("synthetic_users", synthesize_users(distributions, args.seed))


@_register_command(
    "stream",
    "stream",
    "--source",
    "--csv",
    "--destination",
    "--interval",
    "--files-per-batch",
)
def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMS[args.stream](Lake(spark, args.destination))
    if not args.csv:
        input_stream = read_parquet_stream(
            spark, args.source, job.input_table, args.files_per_batch
        )
    elif job.input_table == "landing_files":
        input_stream = LandingArea(spark, args.source).files(
            create_file_stream_reader(spark, args.files_per_batch)
        )
    else:
        raise SystemExit(f"{args.stream} does not read landed CSV files")
    job.start(input_stream, args.interval).awaitTermination()


@_register_command("query", "query", "--data", "--destination", "--format")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined report, audit or other query and write the result to a stage of the same name."""
    Lake(spark, args.destination, args.format).replace(
        args.query, QUERIES[args.query](spark, args.data)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="userlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    exclusive_group.add_argument(
                        alternative, **_OPTIONS[alternative] | {"required": False}
                    )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:<32}{function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("userlake").setLevel(logging.INFO)
    args.run(build_session(f"userlake {args.command}"), args)
