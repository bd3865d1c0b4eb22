"""Command-line interface with one subcommand per job and options for input and output paths."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark import queries
from heliospark.jobs.catch_up import catch_up
from heliospark.jobs.export import list_superseded_exports
from heliospark.jobs.fetch import SLICE_DAYS, fetch_feeds, land_saved_answers
from heliospark.jobs.load import load_responses
from heliospark.jobs.publish import publish
from heliospark.jobs.refresh import refresh
from heliospark.jobs.transform import update_marts
from heliospark.plans.staging import stage
from heliospark.queries.inputs import read_timeline
from heliospark.schemas import (
    ARCHIVE_EVENTS,
    CMES,
    FEED_RESPONSES,
    FEEDS,
    FLARES,
    LIVE_POLLS,
    RAW_TABLES,
)
from heliospark.session import build_session
from heliospark.sources.archive import document_entries
from heliospark.sources.documents import read_documents
from heliospark.sources.feed_service import FeedService
from heliospark.sources.tables import read_files
from heliospark.storage.landing import read_unprocessed_responses
from heliospark.storage.site import Site
from heliospark.storage.table_store import TableStore
from heliospark.storage.warehouse import Warehouse
from heliospark.streaming import aurora, feeds, links, poll_summaries
from heliospark.streaming.batches import read_file_stream

_LIVE_JOBS = {
    "outlook": aurora.maintain_live_outlook,
    "notices": aurora.maintain_notices,
    "readings": partial(
        poll_summaries.maintain_summary, summary=poll_summaries.READINGS
    ),
    "periods": partial(
        poll_summaries.maintain_summary, summary=poll_summaries.KP_PERIODS
    ),
    "episodes": partial(
        poll_summaries.maintain_summary, summary=poll_summaries.STORM_EPISODES
    ),
}

_OPTIONS = {
    "--url": {
        "required": True,
        "help": "the catalogue's base URL, without a feed's name",
    },
    "--answers": {
        "required": True,
        "help": "a folder of files like FLR/<start>_<end>.json",
    },
    "--landing": {"required": True, "help": "the folder of landed responses"},
    "--warehouse": {"required": True, "help": "the folder of the raw tables and marts"},
    "--site": {"required": True, "help": "the folder of the published JSON"},
    "--polls": {"required": True, "help": "the folder where live Kp polls arrive"},
    "--flares": {"required": True, "help": "the folder where raw flare rows arrive"},
    "--cmes": {"required": True, "help": "the folder where raw ejection rows arrive"},
    "--data": {
        "required": True,
        "help": "a warehouse, a site, or a folder of <table>.parquet",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--folder": {
        "required": True,
        "help": "a warehouse, a site or another output folder",
    },
    "--save": {
        "help": "a new folder for the result as Parquet (default: print some rows)"
    },
    "--seed": {"help": "a folder of raw_*.parquet tables to start the warehouse from"},
    "--archive": {"help": "a JSON archive file, or a folder of them, to take in"},
    "--archive-rows": {"help": "a Parquet table of archive entries to take in instead"},
    "--feeds": {"nargs": "+", "choices": list(FEEDS), "default": list(FEEDS)},
    "--start": {
        "type": date.fromisoformat,
        "help": "the first date (default: a week before end)",
    },
    "--end": {"type": date.fromisoformat, "help": "the last date (default: the run's)"},
    "--since": {
        "type": date.fromisoformat,
        "help": "pass over what was fetched before this day",
    },
    "--slice-days": {
        "type": int,
        "default": SLICE_DAYS,
        "help": "the dates per request",
    },
    "--connections": {"type": int, "default": 8, "help": "the most requests at once"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "an ISO time, in UTC (default: now)",
    },
    "--strict": {"action": "store_true", "help": "fail on malformed times"},
    "--every": {
        "help": "keep running and look this often, like '60 seconds' (default: once)"
    },
    "--batch-files": {
        "type": int,
        "help": "the most files per batch (default: all new ones)",
    },
    "--conf": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "Spark settings",
    },
    "job": {"choices": list(_LIVE_JOBS)},
    "name": {
        "choices": list(queries.catalogue()),
        "metavar": "name",
        "help": "see `list`",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "query parameters",
    },
}

# Query parameter parsers, keyed by the type of the parameter's default value.
_PARAMETER_TYPES: dict[type, Callable[[str], object]] = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
    tuple: lambda text: tuple(text.split(",")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in queries.catalogue().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("heliospark").setLevel(logging.INFO)
    options.run(build_session(_parse_assignments(options.conf)), options)


def _build_parser() -> ArgumentParser:
    commands = {
        "fetch": (
            _fetch,
            "--url --landing --start --end --slice-days --connections --run-time",
        ),
        "land": (_land, "--answers --landing --run-time"),
        "load": (_load, "--landing --warehouse --seed --since --feeds"),
        "catch-up": (_catch_up, "--landing --warehouse --seed --since"),
        "transform": (_transform, "--warehouse --seed --run-time --strict"),
        "publish": (_publish, "--warehouse --site --archive --archive-rows"),
        "refresh": (
            _refresh,
            "--landing --warehouse --site --seed --since --archive --archive-rows"
            " --run-time --strict",
        ),
        "stream-loads": (
            _stream_loads,
            "--landing --warehouse --seed --every --batch-files",
        ),
        "stream-site": (
            _stream_site,
            "--landing --warehouse --site --seed --archive --archive-rows --every --batch-files",
        ),
        "stream-calendar": (
            _stream_calendar,
            "--landing --data --output --every --batch-files",
        ),
        "stream-links": (
            _stream_links,
            "--flares --cmes --output --every --batch-files",
        ),
        "stream-live": (_stream_live, "job --polls --output --every --batch-files"),
        "query": (_query, "name --data --set --save"),
        "unused": (_list_unused_dirs, "--folder"),
    }
    parser = ArgumentParser(
        prog="heliospark", description="Jobs for solar and geomagnetic events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*option_names.split(), "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, run_time=datetime.now(timezone.utc))
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the three feeds and write the responses to the landing directory."""
    fetch_feeds(
        spark,
        FeedService(options.url),
        options.landing,
        options.run_time,
        start=options.start,
        end=options.end,
        slice_days=options.slice_days,
        connections=options.connections,
    )


def _land(spark: SparkSession, options: Namespace) -> None:
    """Ingest saved JSON responses into the landing directory."""
    land_saved_answers(spark, options.answers, options.landing, options.run_time)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Merge newly landed responses into the raw tables."""
    tables = [table for table in RAW_TABLES if table.feed in options.feeds]
    warehouse = _open_warehouse(spark, options)
    load_responses(warehouse, _read_new_responses(warehouse, options), tables)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Apply pending daily loads and log the table row counts."""
    responses = read_files(spark, options.landing, FEED_RESPONSES)
    catch_up(_open_warehouse(spark, options), _filter_since(responses, options))


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Update the timeline and outlook marts from the raw tables."""
    warehouse = _open_warehouse(spark, options)
    update_marts(warehouse, options.run_time, strict=options.strict)
    warehouse.commit()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the outlook and the merged archive as JSON."""
    with _read_previous_archive(spark, options) as previous_archive:
        publish(
            TableStore(spark, options.warehouse),
            Site(spark, options.site),
            previous_archive,
        )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load, transform and publish."""
    warehouse = _open_warehouse(spark, options)
    with _read_previous_archive(spark, options) as previous_archive:
        refresh(
            warehouse,
            _read_new_responses(warehouse, options),
            Site(spark, options.site),
            options.run_time,
            earlier=previous_archive,
            strict=options.strict,
        )


def _stream_loads(spark: SparkSession, options: Namespace) -> None:
    """Stream landed responses into the raw tables."""
    responses = read_file_stream(
        spark, options.landing, FEED_RESPONSES, options.batch_files
    )
    feeds.maintain_raw_tables(
        responses, options.warehouse, seed_dir=options.seed, every=options.every
    ).awaitTermination()


def _stream_site(spark: SparkSession, options: Namespace) -> None:
    """Load, transform and publish as responses land."""
    with _read_previous_archive(spark, options) as previous_archive:
        feeds.maintain_site(
            read_file_stream(
                spark, options.landing, FEED_RESPONSES, options.batch_files
            ),
            options.warehouse,
            options.site,
            seed_dir=options.seed,
            earlier=previous_archive,
            every=options.every,
        ).awaitTermination()


def _stream_calendar(spark: SparkSession, options: Namespace) -> None:
    """Update daily event counts as responses land."""
    responses = read_file_stream(
        spark, options.landing, FEED_RESPONSES, options.batch_files
    )
    timeline = read_timeline(spark, options.data)
    feeds.maintain_daily_counts(
        responses, timeline, options.output, every=options.every
    ).awaitTermination()


def _stream_links(spark: SparkSession, options: Namespace) -> None:
    """Join incoming CMEs to the flares they reference."""
    flares = stage(
        read_file_stream(spark, options.flares, FLARES, options.batch_files), FLARES
    )
    cmes = stage(read_file_stream(spark, options.cmes, CMES, options.batch_files), CMES)
    links.maintain_linked_pairs(
        flares, cmes, options.output, every=options.every
    ).awaitTermination()


def _stream_live(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the live Kp feed."""
    polls = read_file_stream(spark, options.polls, LIVE_POLLS, options.batch_files)
    start_job = _LIVE_JOBS[options.job]
    start_job(polls, output_dir=options.output, every=options.every).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    query = queries.catalogue()[options.name]
    defaults = query.__kwdefaults__ or {}
    parameters = {"run_time": options.run_time} if "run_time" in defaults else {}
    for name, raw_value in _parse_assignments(options.set).items():
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has {sorted(defaults)}"
            )
        parameters[name] = _PARAMETER_TYPES.get(type(defaults[name]), str)(raw_value)
    result = query(spark, options.data, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _list_unused_dirs(spark: SparkSession, options: Namespace) -> None:
    """List superseded and orphaned directories, which are safe to delete when no job is running."""
    site = Site(spark, options.folder)
    store = site if site.edition.number else TableStore(spark, options.folder)
    for path in [
        *store.unused_folders(),
        *list_superseded_exports(spark, options.folder),
    ]:
        print(path)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value for name, _, value in (item.partition("=") for item in assignments)
    }


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.seed)


def _read_new_responses(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return _filter_since(
        read_unprocessed_responses(warehouse, options.landing), options
    )


def _filter_since(responses: DataFrame, options: Namespace) -> DataFrame:
    if options.since is None:
        return responses
    return responses.filter(
        F.col("fetched_at") >= F.lit(options.since).cast("timestamp_ntz")
    )


@contextmanager
def _read_previous_archive(
    spark: SparkSession, options: Namespace
) -> Iterator[DataFrame | None]:
    if options.archive and options.archive_rows:
        raise SystemExit("give either --archive or --archive-rows")
    if options.archive:
        with document_entries(read_documents(spark, options.archive)) as entries:
            yield entries
    elif options.archive_rows:
        yield read_files(spark, options.archive_rows, ARCHIVE_EVENTS)
    else:
        yield None
