"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

The exit status is 0 if the job completed and passed its quality gate, and 1 otherwise.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ladderlake.ingest.index import MAIN_FORMATS
from ladderlake.ingest.reports import RATING_CUTOFF
from ladderlake.model import training
from ladderlake.model.analysis import Analysis
from ladderlake.model.forest import UsageModel
from ladderlake.model.insights import BRIEFING_MIN_MODEL_ROWS
from ladderlake.plans import catalog, dashboard, marts, refresh, trends, usage
from ladderlake.quality.queries import catalog_quality_gate, usage_quality_gate
from ladderlake.runlog import log
from ladderlake.session import start_session
from ladderlake.sources import landing
from ladderlake.sources.database import Database
from ladderlake.sources.tables import stream_table
from ladderlake.sources.warehouse import Warehouse
from ladderlake.streaming import loaders
from ladderlake.streaming import marts as live_marts

_QUERY_PACKAGES = (
    "ingest",
    "marts",
    "quality",
    "analytics",
    "teams",
    "model",
    "plans",
    "streaming",
)
_MAX_DISPLAY_ROWS = 20


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"ladderlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Jobs:
    """Subcommand handlers. Each takes its input from the parsed arguments and returns its report."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args

    def load_catalog(self) -> DataFrame:
        """Load creature documents into the four catalog tables."""
        ids = self.args.ids and range(self.args.ids[0], self.args.ids[1] + 1)
        return catalog.load_catalog(self._warehouse(), self._documents(), ids)

    def load_usage(self) -> DataFrame:
        """Load reports for the latest months into the usage table."""
        report_filters = self.args.formats, self.args.months, self.args.cutoff
        return usage.load_usage(
            self._warehouse(), self._pages(), self._reports(), *report_filters
        )

    def daily(self) -> DataFrame:
        """Load documents, run the catalog quality gate and publish the daily summary."""
        output_dir = self.args.output
        run_date = self.args.run_time.date()
        return catalog.refresh_catalog(
            self._warehouse(), self._documents(), output_dir, run_date
        )

    def weekly(self) -> DataFrame:
        """Reload the primary format, run the usage quality gate and publish the digest and leaderboard."""
        inputs = self._warehouse(), self._pages(), self._reports()
        return usage.refresh_usage(*inputs, self.args.output, self.args.run_time)

    def check(self) -> DataFrame:
        """Run both quality gates, and fail if any check fails."""
        return catalog_quality_gate(self.spark, self.args.folder).unionByName(
            usage_quality_gate(self.spark, self.args.folder, self.args.run_time)
        )

    def profile(self) -> DataFrame:
        """Profile the catalog and stage its type counts."""
        return catalog.profile_catalog(self._warehouse())

    def record_history(self) -> DataFrame:
        """Record each creature's version history. The first run must precede the initial load."""
        return catalog.record_history(self._warehouse(), self._documents())

    def build_marts(self) -> DataFrame:
        """Rebuild and overwrite the four marts."""
        return marts.build_marts(
            self._warehouse().frozen(), self._warehouse(), self.args.hyphenate
        )

    def build_database_marts(self) -> DataFrame:
        """Read the raw tables from a database and overwrite the four marts in it."""
        options = self.args.jdbc_options and json.loads(
            self.args.jdbc_options.read_text()
        )
        raw_db, analytics_db = (
            Database(self.spark, self.args.url, schema, options)
            for schema in self.args.schemas
        )
        return marts.build_database_marts(raw_db, analytics_db, self.args.hyphenate)

    def build_star(self) -> DataFrame:
        """Rebuild and overwrite the star schema."""
        return marts.build_star_schema(self._warehouse())

    def refresh_trends(self) -> DataFrame:
        """Merge reports and refresh the stored trend mart."""
        return trends.refresh_trends(self._warehouse(), self._reports())

    def export_dashboard(self) -> DataFrame:
        """Analyse the stored marts and export them with insights and KPIs."""
        return dashboard.export_dashboard(
            self._warehouse(), self.args.output, self.args.run_time
        )

    def analyse(self) -> DataFrame:
        """Export the dashboard along with a report of usage, type and model metrics."""
        return dashboard.run_analysis(
            self._warehouse(), self.args.output, self.args.run_time
        ).report

    def briefing(self) -> DataFrame:
        """Export findings and team-building advice from the stored marts."""
        mart_dfs = self._read("usage_facts", "creature_dimension", "type_scores")
        analysis = Analysis.of(*mart_dfs, BRIEFING_MIN_MODEL_ROWS)
        return dashboard.export_briefing(analysis, self.args.output, self.args.run_time)

    def train_model(self) -> DataFrame:
        """Train the usage model on the stored marts and save it."""
        mart_dfs = self._read("usage_facts", "creature_dimension")
        training_result = training.train_usage_model(*mart_dfs)
        if training_result.model:
            training_result.model.save(self.args.model)
        return training_result.metrics()

    def score_unranked(self) -> DataFrame:
        """Write a saved model's predictions for creatures that have never been ranked."""
        facts, dimension = self._read("usage_facts", "creature_dimension")
        model = UsageModel.load(self.spark, self.args.model)
        ranked_ids = facts.select("creature_id").distinct()
        return self._saved(training.unranked_scores(model, dimension, ranked_ids))

    def refresh_all(self) -> DataFrame:
        """Run both loads, the mart build and the export. Rerun with the same --run-time to resume."""
        inputs = self._warehouse(), self._documents(), self._reports()
        return refresh.refresh_all(*inputs, self.args.output, self.args.run_time)

    def follow(self) -> None:
        """Run a streaming job that updates tables as files land in a folder."""
        start_stream, source_tables = _STREAMS[self.args.stream]
        inputs = list(map(self._feed, source_tables))
        if start_stream is live_marts.follow_type_scores:
            inputs.append(marts.read_dimension(self._warehouse().frozen()))
        if self.args.fetched_files and source_tables[0] in landing.FILE_READERS:
            start_stream = partial(
                start_stream,
                passed_over=partial(
                    landing.empty_fetches, self.spark, self.args.folder
                ),
            )
        start_stream(
            self._warehouse(), *inputs, interval=self.args.interval
        ).awaitTermination()

    def query(self) -> DataFrame:
        """Run a query by name."""
        query_fn = discover_queries()[self.args.name]
        accepts_run_time = "run_time" in inspect.signature(query_fn).parameters
        kwargs = {"run_time": self.args.run_time} if accepts_run_time else {}
        return self._saved(query_fn(self.spark, self.args.folder, **kwargs))

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.target, self.args.source)

    def _read(self, *table_names: str) -> list[DataFrame]:
        return list(map(self._warehouse().frozen().read, table_names))

    def _landed(self, table: str, folder: str | None) -> DataFrame:
        return (
            landing.FILE_READERS[table](self.spark, folder)
            if folder
            else self._warehouse().read(table)
        )

    def _documents(self) -> DataFrame:
        return self._landed("creature_docs", self.args.documents)

    def _reports(self) -> DataFrame:
        return self._landed("usage_reports", self.args.reports)

    def _pages(self) -> DataFrame:
        return self._landed("index_pages", self.args.pages)

    def _feed(self, table: str) -> DataFrame:
        spark = self.spark
        folder = self.args.folder
        max_files = self.args.files_per_batch
        if self.args.fetched_files and table in landing.FILE_READERS:
            return landing.FILE_READERS[table](
                spark, folder, landing.create_stream_reader(spark, max_files)
            )
        return stream_table(spark, folder, table, max_files)

    def _saved(self, df: DataFrame) -> DataFrame:
        if not self.args.save:
            return df
        df.write.parquet(self.args.save)
        return self.spark.read.schema(df.schema).parquet(self.args.save)


_STREAMS = {
    "documents": (loaders.follow_documents, ["creature_docs"]),
    "reports": (loaders.follow_reports, ["usage_reports"]),
    "corrections": (loaders.follow_corrections, ["usage_reports"]),
    "load-rates": (loaders.follow_load_rates, ["creature_docs", "usage_reports"]),
    "type-scores": (live_marts.follow_type_scores, ["usage_stats"]),
    "trends": (live_marts.follow_usage_trends, ["usage_stats"]),
}

_ARGUMENTS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "folder": {
        "help": "a folder of NAME.parquet tables, or a warehouse unless it is to be followed"
    },
    "--target": {
        "required": True,
        "help": "the warehouse that the job reads and writes",
    },
    "--source": {"help": "where to read the tables that the target doesn't hold yet"},
    "--output": {"required": True, "help": "the folder for exports"},
    "--run-time": {"type": datetime.fromisoformat, "help": "in UTC; now by default"},
    "--documents": {
        "help": "a folder of ID.json files, instead of the creature_docs table"
    },
    "--reports": {
        "help": "a folder of MONTH/FORMAT-CUTOFF.txt files, instead of usage_reports"
    },
    "--pages": {"help": "a folder of .html files, instead of the index_pages table"},
    "--ids": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "requested ids",
    },
    "--formats": {"nargs": "+", "default": MAIN_FORMATS},
    "--months": {
        "type": int,
        "default": usage.DEFAULT_MONTHS,
        "help": "how many of the newest",
    },
    "--cutoff": {
        "type": int,
        "default": RATING_CUTOFF,
        "help": "the reports' rating cutoff",
    },
    "--hyphenate": {
        "action": "store_true",
        "help": "let spaces in ranked names match hyphens",
    },
    "--url": {"required": True, "help": "the database's JDBC URL"},
    "--schemas": {
        "nargs": 2,
        "metavar": ("RAW", "MARTS"),
        "default": ("raw", "analytics"),
    },
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of options, such as user and password",
    },
    "--model": {"required": True, "help": "the saved model's folder"},
    "--save": {"help": "a new folder for the whole result, as Parquet"},
    "--interval": {"help": "such as '5 minutes'; without it, stop once caught up"},
    "--files-per-batch": {"type": int},
    "--fetched-files": {
        "action": "store_true",
        "help": "follow .json and .txt files; a path is read once, so give each fetch its own folder",
    },
}

_TABLE_ARGS = ("--target", "--source")
_EXPORT_ARGS = (*_TABLE_ARGS, "--output", "--run-time")
_COMMANDS = {
    Jobs.load_catalog: (*_TABLE_ARGS, "--documents", "--ids"),
    Jobs.load_usage: (
        *_TABLE_ARGS,
        "--pages",
        "--reports",
        "--formats",
        "--months",
        "--cutoff",
    ),
    Jobs.daily: (*_EXPORT_ARGS, "--documents"),
    Jobs.weekly: (*_EXPORT_ARGS, "--pages", "--reports"),
    Jobs.check: ("folder", "--run-time"),
    Jobs.profile: _TABLE_ARGS,
    Jobs.record_history: (*_TABLE_ARGS, "--documents"),
    Jobs.build_marts: (*_TABLE_ARGS, "--hyphenate"),
    Jobs.build_database_marts: ("--url", "--schemas", "--jdbc-options", "--hyphenate"),
    Jobs.build_star: _TABLE_ARGS,
    Jobs.refresh_trends: (*_TABLE_ARGS, "--reports"),
    Jobs.export_dashboard: _EXPORT_ARGS,
    Jobs.analyse: _EXPORT_ARGS,
    Jobs.briefing: _EXPORT_ARGS,
    Jobs.train_model: (*_TABLE_ARGS, "--model"),
    Jobs.score_unranked: (*_TABLE_ARGS, "--model", "--save"),
    Jobs.refresh_all: (*_EXPORT_ARGS, "--documents", "--reports"),
    Jobs.follow: (
        "stream",
        "folder",
        *_TABLE_ARGS,
        "--interval",
        "--files-per-batch",
        "--fetched-files",
    ),
    Jobs.query: ("name", "folder", "--run-time", "--save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ladderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, arguments in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(job=job, run_time=datetime.now(UTC).replace(tzinfo=None))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its report, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        report = args.job(
            Jobs(spark or start_session(f"ladderlake {args.command}"), args)
        )
        if report is None:
            return 0
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
        return int(
            "passed" in report.columns and not report.filter("NOT passed").isEmpty()
        )
    except Exception:
        log.exception("The %s job failed.", args.command)
        return 1
