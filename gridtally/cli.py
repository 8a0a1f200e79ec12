"""CLI with one subcommand per job. Use ``__main__.py`` as the ``spark-submit`` entry point."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally import schemas
from gridtally.config import Period
from gridtally.jobs import etl, mart, releases, serving, staging
from gridtally.jobs.incremental import IncrementalMart
from gridtally.jobs.uploaded_mart import UploadedMart
from gridtally.plans.catalog import all_queries
from gridtally.session import start_session
from gridtally.sources.commits import list_stale_folders
from gridtally.sources.csv_files import (
    CsvDialect,
    MalformedFeedError,
    naming_malformed_feeds,
    write_csv,
)
from gridtally.sources.feeds import FeedFolder, Feeds, parquet_path
from gridtally.sources.json_records import write_json_records
from gridtally.sources.outputs import archive_of
from gridtally.streaming.confirmation import ReportConfirmation
from gridtally.streaming.intake import EventRouter, ReportDeduplicator
from gridtally.streaming.landing import read_landing
from gridtally.streaming.reliability import LiveReliability, SaidiAlerts
from gridtally.streaming.trips import FeederStatusBoard, TripBursts, TripWindows

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

STREAM_JOBS = {
    "validation": EventRouter,
    "dedup": ReportDeduplicator,
    "reliability": LiveReliability,
    "alerts": SaidiAlerts,
    "windows": TripWindows,
    "bursts": TripBursts,
    "status": FeederStatusBoard,
    "confirmation": ReportConfirmation,
}

WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json_records,
}


def _dialect(options: Options) -> CsvDialect:
    return CsvDialect(
        missing_tokens=not options.keep_tokens, line_breaks=options.line_breaks
    )


def _feeds(spark: SparkSession, options: Options) -> FeedFolder:
    if options.csv:
        return Feeds.from_csv(spark, options.feeds, _dialect(options))
    return Feeds.from_parquet(spark, options.feeds)


def _etl(spark: SparkSession, options: Options) -> DataFrame:
    """Transform six raw CSV feeds into validated records, facts, KPI mart and ranking, as CSV."""
    etl.run_etl(spark, options.raw, options.processed, _dialect(options))
    return etl.control_totals(spark, options.processed)


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load raw and processed CSV into the mart as is; fail on any constraint violation."""
    folders = (options.raw, options.processed, options.mart)
    report = mart.strict_load(spark, *folders, _dialect(options))
    if report.filter("published").isEmpty():
        _output_result(report, options)
        raise SystemExit("Constraints are broken; nothing was published.")
    return mart.Mart.open(spark, options.mart).smoke_counts()


def _stage(spark: SparkSession, options: Options) -> DataFrame:
    """Split the raw tables into staging tables and a quarantine."""
    return staging.run_staging(_feeds(spark, options), options.staging).outcome_counts()


def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Stage the feeds and rebuild the whole mart from the accepted rows."""
    return mart.full_refresh(_feeds(spark, options), options.mart).smoke_counts()


def _update(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally refresh a stored monthly mart with rows that landed since its last update."""
    incremental_mart = IncrementalMart(spark, options.table)
    incremental_mart.refresh(_feeds(spark, options))
    return incremental_mart.read()


def _upload(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest manually uploaded files into the monthly mart and list the rejected records."""
    feeds = Feeds.from_parquet(spark, options.feeds)
    job = UploadedMart(feeds, options.location)
    job.publish(feeds.uploads)
    return job.quarantined()


def _audit(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the diff between two marts, or two releases of the same mart."""
    return releases.audit_releases(spark, options.old, options.new, options.table)


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined report on the published mart, without reading any feed."""
    filters = {"company": options.company, "month": options.month}
    parameters = {name: value for name, value in filters.items() if value is not None}
    return mart.Mart.open(spark, options.mart).report(options.name, **parameters)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL over the mart's tables and views, binding each ? to the next parameter."""
    mart.Mart.open(spark, options.mart).register()
    return serving.run_sql(spark, options.statement, options.parameters)


def _export(spark: SparkSession, options: Options) -> None:
    """Publish the mart's five dashboard reports as JSON records."""
    tables = mart.Mart.open(spark, options.mart)
    kpis = tables[schemas.KPI_MART]
    ranking = tables[schemas.RANKING]
    serving.export_reports(kpis, ranking, options.exports)


def _stale(spark: SparkSession, options: Options) -> None:
    """List superseded data that is safe to delete from a published location."""
    archive = archive_of(spark, options.location)
    superseded = (
        [name for name in archive.names() if name[0].isdigit()]
        if archive.exists()
        else []
    )
    for path in list_stale_folders(spark, options.location) + [
        f"{archive.path}/{n}" for n in superseded
    ]:
        print(path)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on Parquet feeds."""
    query = all_queries()[options.name]
    if options.period is None:
        return query(spark, options.feeds)
    if "period" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} takes no period.")
    return query(spark, options.feeds, period=Period(*options.period))


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job on the files that land in the Parquet feeds' folders."""
    job_class = STREAM_JOBS[options.job]
    feeds = Feeds.from_parquet(spark, options.feeds)
    job = job_class(
        spark, options.location, *(feeds[table] for table in job_class.static_inputs)
    )
    streams = [
        read_landing(spark, t, parquet_path(options.feeds, t))
        for t in job_class.stream_inputs
    ]
    if options.every:
        job.start(*streams, every=options.every)
        spark.streams.awaitAnyTermination()
        return job.read()
    return job.catch_up(*streams)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=WRITERS, default="parquet", help="of --output"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
    dialect_parser = argparse.ArgumentParser(add_help=False)
    dialect_parser.add_argument(
        "--keep-tokens", action="store_true", help="keep NA, NULL etc. as text"
    )
    dialect_parser.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether quoted fields hold line breaks; by default a first pass finds out",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[dialect_parser])
    input_parser.add_argument(
        "--csv", action="store_true", help="the feeds are CSV, not Parquet"
    )

    parser = argparse.ArgumentParser(prog="gridtally")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *positionals: str, parents=()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[output_parser, *parents],
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        return command

    add_command("etl", _etl, "raw", "processed", parents=[dialect_parser])
    add_command("load", _load, "raw", "processed", "mart", parents=[dialect_parser])
    add_command("stage", _stage, "feeds", "staging", parents=[input_parser])
    add_command("refresh", _refresh, "feeds", "mart", parents=[input_parser])
    add_command("update", _update, "feeds", "table", parents=[input_parser])
    add_command("upload", _upload, "feeds", "location")
    add_command("audit", _audit, "old", "new", "table")
    report = add_command("report", _report, "mart")
    report.add_argument("name", choices=serving.REPORTS)
    report.add_argument("--company", help="for the lookup, lineage, summary and trend")
    report.add_argument("--month", help="for the lineage")
    add_command("sql", _sql, "mart", "statement").add_argument("parameters", nargs="*")
    add_command("export", _export, "mart", "exports")
    add_command("stale", _stale, "location")
    query = add_command("query", _query, "feeds")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--period",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the months to list, as yyyy-MM",
    )
    stream = add_command("stream", _stream, "feeds", "location")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )
    return parser


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        WRITERS[options.format](result, options.output)
    else:
        result.show(options.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    try:
        with naming_malformed_feeds():
            if (result := options.run(start_session(), options)) is not None:
                _output_result(result, options)
    except MalformedFeedError as exc:
        raise SystemExit(f"Nothing was published. {exc}") from exc
    except serving.CompanyNotFound as exc:
        raise SystemExit(f"Company not found: {exc}") from exc
