"""Run the warehouse's jobs, streams and reports. Job reports and query results are printed as JSON lines."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from smeltery.errors import InvalidInputError, WriteConflictError
from smeltery.functions.jobs import PROCESSING
from smeltery.functions.variants import to_json_text
from smeltery.models import duration, failure_risk, volume
from smeltery.models.backtest import backtest, load_metrics
from smeltery.operators.gold import SOURCE_TIME, WRITERS
from smeltery.plans import (
    by_day,
    erase,
    landing,
    load,
    maintenance,
    orchestrate,
    polls,
    promote,
    run_log,
    serve,
    setup,
    sync,
)
from smeltery.plans.steps import publish
from smeltery.queries import catalogue
from smeltery.queries.inputs import read_existing_layers
from smeltery.reports import kpis, listing
from smeltery.reports.index import REPORTS
from smeltery.reports.views import register_views
from smeltery.schemas import (
    BRONZE,
    CYCLE_SECONDS,
    DELETE_REQUESTS,
    DELIVERIES,
    GOLD,
    JOB_FIELDS,
    LAYERS,
    RESPONSES,
    STATUS,
    Table,
)
from smeltery.session import build_session
from smeltery.sources.http_feed import FeedClient, PullOptions
from smeltery.sources.jdbc import Database
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming import bronze, cycles, events, gold, polling, recovery
from smeltery.streaming.runner import Schedule, utc_now

# Read secrets from environment variables, since command-line arguments are visible to other processes.
FEED_TOKEN_VARIABLE = "SMELTERY_FEED_TOKEN"
DATABASE_VARIABLES = {"user": "SMELTERY_DB_USER", "password": "SMELTERY_DB_PASSWORD"}

# Printing collects rows to the driver, so larger results must be written with --output.
MAX_PRINTED_ROWS = 100_000

# Command name -> (job function, input table, options passed as keyword arguments).
BATCH_JOBS = {
    "loader": (load.run_loader, RESPONSES, ["--run-time", "--page"]),
    "ingest": (load.ingest_feed, RESPONSES, ["--run-time"]),
    "cycle": (orchestrate.run_cycle, RESPONSES, ["--run-time"]),
    "replay-polls": (polls.ingest_polls, RESPONSES, ["--land"]),
    "replay-loader": (polls.loader_polls, RESPONSES, []),
    "inspect": (landing.inspect_responses, RESPONSES, []),
    "validate": (load.sort_out_records, RESPONSES, []),
    "insert": (load.insert_deliveries, DELIVERIES, ["--run-time"]),
    "upsert": (load.upsert_deliveries, DELIVERIES, ["--run-time"]),
    "replay": (orchestrate.replay_cycles, DELIVERIES, []),
    "log-cycles": (run_log.log_cycles, DELIVERIES, []),
    "by-day": (by_day.refresh_days, DELIVERIES, []),
    "erase": (erase.cascade_delete, DELETE_REQUESTS, []),
    "promote": (promote.promote, None, ["--run-time"]),
    "process": (promote.process_loaded, None, ["--run-time"]),
    "repair": (promote.repair, None, ["--run-time"]),
    "mark": (promote.mark_processed, None, ["--run-time"]),
    "changes": (promote.publish_change_feed, None, ["--run-time"]),
    "summary": (promote.promote_with_summary, None, ["--run-time"]),
    "export": (serve.export_listing, None, []),
    "superseded": (maintenance.superseded_folders, None, []),
    "bucket": (maintenance.bucket_layers, None, ["buckets"]),
}

STREAMING_JOBS = {
    "loader": bronze.start_loader,
    "upserts": bronze.start_upserts,
    "accounted-upserts": recovery.start_accounted_load,
    "cycles": cycles.start_cycles,
    "gold": gold.start_gold_updates,
    "overview": gold.start_overview,
    "ranking": gold.start_ranking,
    "versions": events.start_distinct_versions,
    "failure-alerts": events.start_failure_alerts,
    "stall-alerts": events.start_stall_alerts,
}

# Model name -> (model module, function that selects its training examples from Bronze).
MODELS = {
    "failure-risk": (failure_risk, failure_risk.finished_jobs),
    "duration": (duration, duration.completed_jobs),
}

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's location"},
    "input": {"help": "a Parquet file or folder"},
    "archive": {"help": "the folder of archived responses, which is only read"},
    "purged": {"help": "the folder of the purged copy"},
    "url": {"help": "where to connect"},
    "stream": {"choices": STREAMING_JOBS},
    "report": {"choices": REPORTS},
    "query": {"choices": sorted(catalogue())},
    "model": {"choices": MODELS},
    "model_dir": {"help": "the folder of the saved model"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "learn only from jobs created before this time",
    },
    "statement": {"help": "Spark SQL"},
    "buckets": {"type": int, "help": "how many buckets each layer gets"},
    "data_dir": {"help": "a folder with one <table>.parquet per table"},
    "--input": {
        "help": "a Parquet file or folder with the report's first table, if not the warehouse's"
    },
    "--publish": {
        "action": "store_true",
        "help": "also store the rows in the warehouse, under the report's name",
    },
    "--buckets": {
        "type": int,
        "help": "buckets of a new Bronze and Gold; one per shuffle partition by default",
    },
    "--load-from": {
        "help": "a folder with Bronze, Gold and the run log as <table>.parquet"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp rows with; now, in UTC, by default",
    },
    "--writer": {"choices": WRITERS, "default": SOURCE_TIME.name},
    "--job": {
        "choices": polling.POLLED_JOBS,
        "default": "ingest",
        "help": "what to run on each pull",
    },
    "--interval": {
        "type": int,
        "default": CYCLE_SECONDS,
        "help": "seconds between batches",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "work through what has landed, then end",
    },
    "--land": {
        "action": "store_true",
        "help": "also keep the received responses in the warehouse",
    },
    "--once": {"action": "store_true", "help": "pull once, then end"},
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--last-page": {"type": int, "help": "stop at this page even if the feed has more"},
    "--page-size": {"type": int, "default": PullOptions.page_size},
    "--attempts": {
        "type": int,
        "default": PullOptions.attempts,
        "help": "tries per page",
    },
    "--count": {"type": int, "default": kpis.TOP_WORKSPACES},
    "--by": {"choices": kpis.RANKING_MEASURES, "help": "rank by this measure first"},
    "--page": {"type": int, "default": 1},
    "--limit": {"help": f"jobs per page, at most {listing.MAX_PAGE_SIZE}"},
    "--workspace": {"help": "only this workspace id"},
    "--status": {"help": "only this status, as Gold spells it"},
    "--since": {"help": "only rows written at or after this ISO date or time"},
    "--until": {"help": "only rows written at or before this ISO date or time"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    context = Warehouse(spark, options.warehouse) if "warehouse" in options else spark
    try:
        _write_result(options.run(context, options), options.output)
    except (InvalidInputError, WriteConflictError) as error:
        raise SystemExit(f"smeltery: {error}") from error


def build_parser() -> ArgumentParser:
    """Build the CLI parser, taking each command's help text from the docstring of the function it runs."""
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write resulting rows to this new Parquet folder instead of printing them",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arguments: str, help_from: Callable | None = None
    ) -> None:
        description = (help_from or handler).__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, run_time=utc_now())

    add_command("setup", _set_up_warehouse, "warehouse", "--load-from", "--buckets")
    for name, (job, table, settings) in BATCH_JOBS.items():
        inputs = ["input"] if table else []
        add_command(
            name,
            partial(_run_job, job, table, settings),
            "warehouse",
            *inputs,
            *settings,
            help_from=job,
        )
    add_command(
        "merge",
        _merge,
        "warehouse",
        "--writer",
        "--run-time",
        help_from=promote.merge_gold,
    )
    add_command("sync", _sync, "warehouse", "url", "--writer", "--run-time")
    add_command(
        "dashboard", _refresh_dashboard, "warehouse", help_from=serve.refresh_dashboard
    )
    add_command("compact", _compact, "warehouse")
    add_command(
        "stream",
        _stream,
        "stream",
        "warehouse",
        "input",
        "--interval",
        "--catch-up",
        "--files-per-batch",
    )
    pull_options = ["--last-page", "--page-size", "--attempts"]
    add_command(
        "poll",
        _poll,
        "warehouse",
        "url",
        "--job",
        "--interval",
        "--once",
        *pull_options,
    )
    add_command("purge", _purge, "archive", "input", "purged")
    add_command("overview", _overview, "warehouse", help_from=kpis.overview)
    add_command("top", _top, "warehouse", "--count", "--by")
    add_command(
        "list",
        _list_jobs,
        "warehouse",
        "--page",
        "--limit",
        "--workspace",
        "--status",
        "--since",
        "--until",
    )
    add_command("report", _report, "report", "warehouse", "--input", "--publish")
    add_command("train", _train, "model", "warehouse", "model_dir", "cutoff")
    add_command("score", _score, "model", "warehouse", "model_dir")
    add_command("forecast", _forecast, "warehouse", "cutoff")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("query", _query, "query", "data_dir")
    return parser


def _run_job(
    job: Callable,
    table: Table | None,
    settings: Sequence[str],
    warehouse: Warehouse,
    options: Namespace,
) -> object:
    inputs = [read_table(warehouse.spark, table, options.input)] if table else []
    option_names = [
        setting.removeprefix("--").replace("-", "_") for setting in settings
    ]
    return job(
        warehouse, *inputs, **{name: getattr(options, name) for name in option_names}
    )


def _set_up_warehouse(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Create any missing warehouse tables, optionally load existing data, and show row counts."""
    existing_layers = (
        read_existing_layers(warehouse.spark, options.load_from)
        if options.load_from
        else {}
    )
    setup.set_up_warehouse(warehouse, options.buckets, **existing_layers)
    return setup.count_layer_rows(warehouse)


def _merge(warehouse: Warehouse, options: Namespace) -> object:
    return promote.merge_gold(warehouse, WRITERS[options.writer], options.run_time)


def _sync(warehouse: Warehouse, options: Namespace) -> dict[str, int]:
    """Import a JDBC database, run a Gold writer, and upsert the changed rows back into the database."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    return sync.sync_database(
        warehouse, Database(options.url, credentials), partial(_merge, options=options)
    )


def _refresh_dashboard(warehouse: Warehouse, _: Namespace) -> dict[str, list[str]]:
    table_names = serve.refresh_dashboard(warehouse)
    published_tables = warehouse.snapshot().tables
    return {name: published_tables[name].base for name in table_names}


def _compact(warehouse: Warehouse, _: Namespace) -> dict[str, object]:
    """Compact each multi-folder table into a single folder, and list the superseded folders."""
    return {
        "compacted": maintenance.compact_all(warehouse),
        "superseded": maintenance.superseded_folders(warehouse),
    }


def _stream(warehouse: Warehouse, options: Namespace) -> StreamingQuery:
    """Run a streaming job on the files that land in a folder."""
    schedule = Schedule(
        None if options.catch_up else options.interval, options.files_per_batch
    )
    return STREAMING_JOBS[options.stream](warehouse, options.input, schedule)


def _poll(warehouse: Warehouse, options: Namespace) -> object:
    """Poll the live feed and load its responses, using the bearer token in SMELTERY_FEED_TOKEN."""
    pull_options = PullOptions(
        last_page=options.last_page,
        page_size=options.page_size,
        attempts=options.attempts,
    )
    client = FeedClient(options.url, os.environ[FEED_TOKEN_VARIABLE], pull_options)
    if options.once:
        return polling.poll_once(warehouse, client, options.run_time, options.job)
    return polling.start_polling(
        warehouse, client, Schedule(options.interval), options.job
    )


def _purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy a response archive, omitting jobs with delete requests, and count the erased and kept records."""
    requests_df = read_table(spark, DELETE_REQUESTS, options.input)
    purged_df = erase.purge_archive(spark, options.archive, requests_df, options.purged)
    totals = [
        F.sum(column).alias(column) for column in ("records_erased", "records_kept")
    ]
    return purged_df.agg(count("*").alias("responses"), *totals)


def _overview(warehouse: Warehouse, _: Namespace) -> DataFrame:
    return kpis.overview(warehouse.read(GOLD))


def _top(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the top workspaces, ranked by contact count by default."""
    return kpis.top_workspaces(
        kpis.workspace_measures(warehouse.read(GOLD)), options.count, options.by
    )


def _list_jobs(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List one page of filtered jobs, newest first, with pagination metadata."""
    params = {
        name: getattr(options, name)
        for name in ("page", "limit", "workspace", "status", "since", "until")
    }
    return listing.listing_page(warehouse.read(GOLD), **params)


def _report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run an audit or analysis on the current warehouse snapshot."""
    report, *tables = REPORTS[options.report]
    inputs = list(map(warehouse.snapshot().read, tables))
    if options.input:
        inputs[0] = read_table(warehouse.spark, tables[0], options.input)
    return (
        publish(warehouse, options.report, report(*inputs))
        if options.publish
        else report(*inputs)
    )


def _train(warehouse: Warehouse, options: Namespace) -> dict[str, float | None]:
    """Train a model on jobs created before a cutoff, save it to a new folder, and evaluate it on later jobs."""
    model, select_examples = MODELS[options.model]
    backtest(
        model,
        select_examples(warehouse.read(BRONZE)),
        options.cutoff,
        options.model_dir,
    )
    return load_metrics(warehouse.spark, options.model_dir)


def _score(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Score each running job with a saved model."""
    running_df = (
        warehouse.read(BRONZE).filter(col(STATUS) == PROCESSING).select(*JOB_FIELDS)
    )
    return MODELS[options.model][0].predict(running_df, options.model_dir)


def _forecast(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Forecast hourly job submissions for the week starting at a cutoff."""
    return volume.forecast_hourly_volume(warehouse.read(BRONZE), options.cutoff)


def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and views."""
    snapshot = warehouse.snapshot()
    tables = {
        name: snapshot.as_stored(name)
        for name in snapshot.tables
        if name != serve.LISTING_EXPORT.name
    }
    for name, table in (
        tables | {layer.name: layer for layer in LAYERS.values()}
    ).items():
        snapshot.read(table).createOrReplaceTempView(name)
    register_views(snapshot.read(BRONZE), snapshot.read(GOLD))
    return warehouse.spark.sql(options.statement)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a folder of tables without modifying it."""
    return catalogue()[options.query](spark, options.data_dir)


def _write_result(result: object, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )
    elif output_path:
        result.write.parquet(output_path)
    else:
        lines = result.select(to_json_text(struct("*"))).take(MAX_PRINTED_ROWS + 1)
        if len(lines) > MAX_PRINTED_ROWS:
            raise InvalidInputError(
                f"the result has more than {MAX_PRINTED_ROWS} rows; write it with --output"
            )
        for (line,) in lines:
            print(line)
