"""The command line: one command per job, for a scheduler to call."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from castmart.catalog import marts, named_queries, streaming_jobs
from castmart.plans.ingest.extraction import Endpoints, extract_and_land
from castmart.plans.ingest.loading import ingest, load_landing_folder, read_raw_tables
from castmart.plans.star import fact
from castmart.plans.star.erasure import erase_closed_accounts
from castmart.plans.star.fact_feed import read_insert_stream, publish_changes_if_enabled
from castmart.plans.star.gated_build import MODELS, build_gated
from castmart.plans.star.quarantined_build import (
    reconcile_record_counts,
    build_with_quarantine,
)
from castmart.plans.star.refresh import recover, refresh
from castmart.plans.star.staging import STAGING_MODELS, register_view
from castmart.plans.star.strict_build import build_strict
from castmart.session import build_session
from castmart.sources.dataset import read_raw_feeds, read_table, read_table_stream
from castmart.sources.folders import Folder
from castmart.sources.warehouse import Warehouse
from castmart.streaming.landing import start_landing_job
from castmart.streaming.runner import start_job

FACT_LOAD_MODES = {
    "create": fact.create_fact,
    "newest": fact.merge_newest_snapshot,
    "catch-up": fact.catch_up,
    "backfill": fact.backfill,
}

_PATH_ARG_HELP = {
    "source": "folder with the input tables",
    "landing": "root of the landed JSON files",
    "warehouse": "root of the warehouse tables",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("castmart").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    status = args.run(spark, args) or 0
    if args.run in (_build, _rebuild, _fact, _refresh, _recover, _admit, _erase):
        publish_changes_if_enabled(Warehouse(spark, args.warehouse))
    return status


def _extract(spark: SparkSession, args: Namespace) -> None:
    """land the recorded pulls as JSON files"""
    extract_and_land(Endpoints.read(spark, args.source), args.landing)


def _load(spark: SparkSession, args: Namespace) -> None:
    """load the waiting files into the raw tables"""
    _show_load_summary(
        load_landing_folder(
            args.landing, Warehouse(spark, args.warehouse), args.stamp == "pull"
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """extract, then load"""
    endpoints = Endpoints.read(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    _show_load_summary(ingest(endpoints, args.landing, warehouse, args.stamp == "pull"))


def _build(spark: SparkSession, args: Namespace) -> int:
    """build the star behind its data tests; exits with 1 if one fails"""
    runs = build_gated(
        _resolve_raw_tables(spark, args),
        Warehouse(spark, args.warehouse),
        args.select,
        args.strict,
    )
    for run in runs:
        print(
            f"{run.model:24} {run.status:8} {'' if run.row_count is None else run.row_count}"
        )
    return int(any(run.status != "passed" for run in runs))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """rebuild the star from all loads, with failing rows in quarantine"""
    raw = _resolve_raw_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    build_with_quarantine(raw, warehouse)
    reconcile_record_counts(raw, warehouse).groupBy("target").sum().show(truncate=False)


def _admit(spark: SparkSession, args: Namespace) -> int:
    """rebuild the star from the loads without an uncastable value; exits with 1 if one was refused"""
    return int(
        not build_strict(
            _resolve_raw_tables(spark, args), Warehouse(spark, args.warehouse)
        )
    )


def _fact(spark: SparkSession, args: Namespace) -> None:
    """load the fact alone"""
    FACT_LOAD_MODES[args.mode](
        _resolve_raw_tables(spark, args)["streams"], Warehouse(spark, args.warehouse)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """extract, load, merge everything new into the star, and show the game report"""
    report = refresh(
        Endpoints.read(spark, args.source),
        args.landing,
        Warehouse(spark, args.warehouse),
    )
    if not args.no_report:
        report.show(truncate=False)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """load a backlog of landed files and merge every pull into the star"""
    recover(args.landing, Warehouse(spark, args.warehouse))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """erase the accounts that the source's user directory lacks from the fact and the raw tables"""
    directory = read_table(spark, args.source, "user_directory")
    if directory.isEmpty():
        raise SystemExit("the user directory is empty, which would erase every account")
    erase_closed_accounts(directory, Warehouse(spark, args.warehouse)).groupBy(
        "source_table"
    ).sum().show()


def _mart(spark: SparkSession, args: Namespace) -> None:
    """build or refresh derived tables, such as histories and dashboard aggregates"""
    for name in args.names:
        marts()[name](
            spark,
            args.source or args.warehouse,
            target=Warehouse(spark, args.warehouse),
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """follow the files that arrive in a folder with a streaming job"""
    job = streaming_jobs()[args.job]
    warehouse = Warehouse(spark, args.warehouse)
    folder = args.watch
    follows_fact = job.follows == "fact_history"
    if follows_fact and not folder:
        query = start_job(
            job,
            read_insert_stream(warehouse, args.files_per_batch),
            warehouse,
            args.every,
        )
    elif not folder:
        raise SystemExit(f"{job.name} needs --watch")
    elif follows_fact and _is_table_path(spark, folder):
        raise SystemExit(
            "a table's folders hold rows more than once; leave out --watch to follow the fact"
        )
    elif job.follows == "landed_files":
        query = start_landing_job(
            job, folder, warehouse, args.every, args.files_per_batch
        )
    else:
        query = start_job(
            job,
            read_table_stream(spark, folder, job.follows, args.files_per_batch),
            warehouse,
            args.every,
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """run a named query on a dataset folder or a warehouse"""
    _write_or_show(named_queries()[args.name](spark, args.source), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run Spark SQL on a warehouse's tables and staging views"""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        table.read().createOrReplaceTempView(table.spec.name)
    for feed, raw in read_raw_tables(warehouse).items():
        register_view(STAGING_MODELS[feed](raw), f"stg_{feed}")
    _write_or_show(spark.sql(args.statement), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """merge small appends, and print the folders and files that are no longer in use"""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        table.compact()
        # The feed needs the fact's retired parts until it has caught up.
        publish_changes_if_enabled(warehouse)
        for path in (*table.unused_folders(), *table.old_versions()):
            print(path)


def _is_table_path(spark: SparkSession, path: str) -> bool:
    folder = Folder(spark, path)
    return any(
        "write_id=" in name
        for name in (path, *folder.names("."), *folder.names("data"))
    )


def _resolve_raw_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return (
        read_raw_feeds(spark, args.raw)
        if args.raw
        else read_raw_tables(Warehouse(spark, args.warehouse))
    )


def _show_load_summary(files: DataFrame) -> None:
    files.groupBy("feed", "status").count().orderBy("feed", "status").show()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], int | None], *folders: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=_PATH_ARG_HELP[folder]
            )
        return options

    command(_extract, "source", "landing")
    for options in (
        command(_load, "landing", "warehouse"),
        command(_ingest, "source", "landing", "warehouse"),
    ):
        options.add_argument(
            "--stamp",
            choices=["pull", "load"],
            default="pull",
            help="the time that names a snapshot",
        )
    build, rebuild, load_fact = (
        command(run, "warehouse") for run in (_build, _rebuild, _fact)
    )
    for options in (build, rebuild, load_fact, command(_admit, "warehouse")):
        options.add_argument(
            "--raw", help="folder with the raw tables, if not the warehouse's own"
        )
    build.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        help="the models to build",
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="stop at a value that doesn't fit its type",
    )
    load_fact.add_argument("mode", choices=FACT_LOAD_MODES)
    chain = command(_refresh, "source", "landing", "warehouse")
    chain.add_argument(
        "--no-report",
        action="store_true",
        help="skip the report, which reads the whole fact",
    )
    command(_recover, "landing", "warehouse")
    command(_erase, "source", "warehouse")
    mart = command(_mart, "warehouse")
    mart.add_argument(
        "names",
        nargs="+",
        choices=sorted(marts()),
        metavar="NAME",
        help="some of: %(choices)s",
    )
    mart.add_argument(
        "--source", help="folder with the input tables, if not the warehouse's own"
    )
    stream = command(_stream, "warehouse")
    stream.add_argument("job", choices=sorted(streaming_jobs()))
    stream.add_argument(
        "--watch",
        help="folder in which the job's input arrives, if it isn't the warehouse's fact",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of so many files",
    )
    query = command(_query, "source")
    sql = command(_sql, "warehouse")
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sql.add_argument("statement")
    for options in (query, sql):
        options.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    command(_compact, "warehouse")
    return parser
