"""The command line: one entry point per job, with every location as an argument.

Each command exits with a non-zero status if it fails, so a scheduler can chain them and repeat any of them.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellfade.catalog import get_all_queries
from cellfade.plans import compaction, report
from cellfade.plans.incremental import RateStore
from cellfade.plans.landing import History, Landing
from cellfade.plans.replay import RunHistory
from cellfade.quality.files import check_lines
from cellfade.session import build_session
from cellfade.sources import filesystem, folders, result_fields, results, uploads
from cellfade.sources.tables import TABLE_SCHEMAS
from cellfade.streaming.backfill import watch_table
from cellfade.streaming.intake import DistinctReadingStream, FolderStream
from cellfade.streaming.monitoring import (
    CapacityAlertStream,
    HourlyCapacityStream,
    LatestStateStream,
)
from cellfade.streaming.rates import RateStream, ReportStream, UploadReportStream

_log = logging.getLogger(__name__)

_PREVIEW_ROWS = 50
_UNREAD_LINES_FOLDER = "_unread_lines"

# Each streaming job, and the table whose columns the files in its inbox have.
_STREAMS = {
    "rates": (RateStream, "readings"),
    "report": (ReportStream, "readings"),
    "uploads": (UploadReportStream, "upload_files"),
    "distinct": (DistinctReadingStream, "readings"),
    "hourly": (HourlyCapacityStream, "readings"),
    "latest": (LatestStateStream, "readings"),
    "alerts": (CapacityAlertStream, "readings"),
}
_STORES = {"landing": Landing, "history": History, "store": RateStore}


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the mean loss rate by m_vs and by temperature for a folder of CSV files."""
    report.analyze_folder(spark, args.data_folder, args.result_root, args.form)


def upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a CSV file, or all those in a folder tree, replacing earlier files of the same base name."""
    files = uploads.with_upload_metadata(
        folders.list_tree(spark, args.source), args.upload_id, args.uploaded_at
    )
    Landing(spark, args.landing).ingest(files)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a Parquet delivery of typed readings in a history, replacing earlier rows of the same files."""
    History(spark, args.history).land(spark.read.parquet(args.delivery))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute both results from everything landed and replace the published ones, daily or by hand."""
    location = filesystem.require_exists(
        spark, args.landing or args.history, "landed table"
    )
    landed = Landing(spark, location) if args.landing else History(spark, location)
    if not landed.table.batches():
        raise FileNotFoundError(f"Nothing has been landed in {location}")
    report.refresh(landed.readings(), args.result_root, args.form)


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet delivery to a rate store and publish both results, recomputing only what it touches."""
    store = RateStore(spark, args.store)
    store.deliver(spark.read.parquet(args.delivery))
    store.publish(args.result_root)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the temperature result that each past run gives from the readings that were loaded by then."""
    RunHistory(spark, args.location).replay(
        spark.read.parquet(args.readings), spark.read.parquet(args.runs)
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a landing table, history or rate store in one piece, so that reads no longer visit every earlier batch."""
    for table in _STORES[args.kind](
        spark, filesystem.require_exists(spark, args.location, args.kind)
    ).tables:
        table.compact()


def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every result under a result root as one table, and report the lines that are no result."""
    _write_or_show(
        results.fetch(spark, args.result_root).orderBy("format", "dimension", "key"),
        args.output,
    )
    unread = results.unread_lines(spark, args.result_root)
    if n_unread := unread.count():
        _log.warning("%d lines under %s are no result", n_unread, args.result_root)
        _write_or_show(unread, args.output and f"{args.output}/{_UNREAD_LINES_FOLDER}")


def fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch what any analysis left under a result root, whatever its columns, as one row per field."""
    _write_or_show(result_fields.fetch_fields(spark, args.result_root), args.output)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the lines of a folder of CSV files into a clean table and a quarantine table."""
    check_lines(
        report.validate_folder(spark, args.data_folder, args.output_root),
        args.output_root,
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a Parquet table of readings by week of reading."""
    compaction.compact_by_week(spark.read.parquet(args.readings), args.output_root)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the clean rows of each new CSV file in a folder exactly once."""
    job = FolderStream(spark, args.location, args.data_folder)
    job.start(job.arrivals(), args.every).awaitTermination()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a streaming job's tables current with the Parquet files that appear in an inbox."""
    job, table = _STREAMS[args.job]
    arrivals = watch_table(
        spark,
        filesystem.require_exists(spark, args.inbox, "inbox"),
        TABLE_SCHEMAS[table],
    )
    job(spark, args.location).start(arrivals, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a folder of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.tables_dir), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _utc_time(text: str) -> datetime:
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="cellfade", description="Battery telemetry analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(location)
        return options

    form = {
        "choices": results.FORMS,
        "default": "csv",
        "help": "the form of the result files",
    }
    output = {
        "help": "a new folder for the whole result as Parquet; without it, the first rows are printed"
    }
    every = {
        "metavar": "INTERVAL",
        "help": "keep polling, such as every '5 minutes', instead of catching up once",
    }

    command(analyze, "data_folder", "result_root").add_argument("--form", **form)

    uploading = command(upload, "source", "landing")
    uploading.add_argument(
        "--upload-id", type=int, default=0, help="orders uploads of the same time"
    )
    uploading.add_argument(
        "--uploaded-at",
        type=_utc_time,
        default="now",
        help="an ISO time; the latest upload wins",
    )

    command(land, "delivery", "history")

    refreshing = command(refresh, "result_root")
    refreshing.add_argument("--form", **form)
    landed = refreshing.add_mutually_exclusive_group(required=True)
    landed.add_argument("--landing", help="a table filled by the upload command")
    landed.add_argument("--history", help="a table filled by the land command")

    command(update, "delivery", "store", "result_root")
    command(replay, "readings", "runs", "location")
    command(consolidate, "location").add_argument(
        "--kind", choices=_STORES, required=True
    )
    command(read, "result_root").add_argument("--output", **output)
    command(fields, "result_root").add_argument("--output", **output)
    command(quarantine, "data_folder", "output_root")
    command(compact, "readings", "output_root")
    command(watch, "data_folder", "location").add_argument("--every", **every)

    streaming = command(stream, "inbox", "location")
    streaming.add_argument("--job", choices=_STREAMS, required=True)
    streaming.add_argument("--every", **every)

    querying = command(query)
    querying.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument("tables_dir")
    querying.add_argument("--output", **output)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on the given session or a new one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cellfade").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")
