"""Load daily CSV logs into a store, correct and audit it, follow streams, or run a query."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import date_range
from playledger.named_queries import get_named_queries, get_query_summary
from playledger.operators.frames import union_all
from playledger.operators.validation import Masters
from playledger.plans.audit import audit
from playledger.plans.catchup import catch_up
from playledger.plans.compaction import TARGET_FILE_BYTES, compact_bronze
from playledger.plans.corrections import (
    erase_customers,
    reprocess_quarantine,
    restate_catalog,
)
from playledger.plans.gate import QualityGateError
from playledger.plans.loading import Loader
from playledger.plans.masters import InvalidMasterError, load_master
from playledger.plans.publishing import RunOptions
from playledger.plans.raw_logs import CsvLogs
from playledger.plans.runs import LOAD_MODES, RunMode, UnfinishedRunError
from playledger.plans.store import UnmanagedFolderError, Store
from playledger.quality.arrivals import file_health
from playledger.schemas import FEEDS, MASTERS
from playledger.session import build_session, interim_scope, run_concurrently
from playledger.sources.csv_files import RawFolder
from playledger.streaming.named_jobs import STREAM_JOBS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a precondition or quality gate fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with interim_scope():
            arguments.command(arguments)
    except (
        UnmanagedFolderError,
        QualityGateError,
        InvalidMasterError,
        UnfinishedRunError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _check_files(arguments: Namespace) -> None:
    """Check the headers and lines of the raw files in a date range, without loading them."""
    raw_folder = _build_raw_folder(arguments)
    dates = date_range(arguments.start_date, arguments.days)
    _write_or_show(
        union_all(file_health(raw_folder.lines(feed, dates), feed) for feed in FEEDS),
        arguments,
    )


def _load(arguments: Namespace) -> None:
    """Load or replay a range of days, and print the quality report."""
    _print_json(
        _build_loader(arguments).load_range(
            arguments.start_date, arguments.days, arguments.mode
        )
    )


def _load_pending_days(arguments: Namespace) -> None:
    """Backfill all delivered days that are not yet in a release, oldest first."""
    retry_delay = timedelta(seconds=arguments.pause)
    _print_json(
        catch_up(
            _build_loader(arguments),
            _build_raw_folder(arguments).dates(),
            arguments.retries,
            retry_delay,
        )
    )


def _show_status(arguments: Namespace) -> None:
    """Show the current release, the outstanding days, and any unfinished run that needs a retry."""
    runs = _build_store(arguments).runs
    release = runs.last_release()
    unfinished_run = runs.unfinished()
    _print_json(
        {
            "release": release.number or None,
            "last_date": max(release.done_dates, default=None),
            "outstanding_dates": sorted(
                set(_build_raw_folder(arguments).dates()) - release.done_dates
            ),
            "unfinished_run": unfinished_run and vars(unfinished_run),
        }
    )


def _restate(arguments: Namespace) -> None:
    """Restate stored events using a corrected catalog file."""
    _print_json(
        restate_catalog(
            _build_store(arguments),
            _load_masters(arguments),
            _build_run_options(arguments),
        )
    )


def _release_quarantine(arguments: Namespace) -> None:
    """Release quarantined events that pass validation against the current master files."""
    outcomes_df = reprocess_quarantine(
        _build_store(arguments), _load_masters(arguments), _build_run_options(arguments)
    )
    group_cols = ["feed", "old_reason", "new_reason"]
    _print_json(
        [
            row.asDict()
            for row in outcomes_df.groupBy(*group_cols)
            .count()
            .orderBy(*group_cols)
            .collect()
        ]
    )


def _erase(arguments: Namespace) -> None:
    """Remove customers from every table and export, and exclude them from future loads."""
    customers_df = (
        _get_session()
        .read.text(arguments.ids)
        .toDF("customer_id")
        .filter("customer_id <> ''")
    )
    _print_json(
        erase_customers(
            _build_store(arguments), customers_df, RunOptions(require_rows=False)
        )
    )


def _compact(arguments: Namespace) -> None:
    """Compact the small bronze files of completed days."""
    _print_json(
        compact_bronze(
            _build_store(arguments), arguments.through, arguments.target_bytes
        )
    )


def _audit(arguments: Namespace) -> None:
    """Count what a reload under the current master files would change."""
    audit_df = audit(
        _build_store(arguments), _load_masters(arguments), arguments.strict
    )
    _print_json([row.asDict() for row in audit_df.collect()])


def _stream(arguments: Namespace) -> None:
    """Run a streaming job that updates tables from typed Parquet files arriving in an inbox."""
    job_dir = f"{arguments.root}/streams/{arguments.job}"
    job = STREAM_JOBS[arguments.job](_get_session(), job_dir, _load_masters(arguments))
    job.start(arguments.inbox, arguments.every).awaitTermination()


def _query(arguments: Namespace) -> None:
    """Run a query on a folder of source tables, or a report or model on a store."""
    _write_or_show(
        get_named_queries()[arguments.name](_get_session(), arguments.tables), arguments
    )


def _queries(arguments: Namespace) -> None:
    """List the queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{get_query_summary(query)}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_store(arguments: Namespace) -> Store:
    feeds = [
        feed.with_fields(*getattr(arguments, f"{feed.name}_field")) for feed in FEEDS
    ]
    return Store(_get_session(), arguments.root, feeds, export_folder=arguments.exports)


def _build_raw_folder(arguments: Namespace) -> RawFolder:
    return RawFolder(_get_session(), arguments.raw or f"{arguments.root}/raw")


def _load_masters(arguments: Namespace) -> Masters:
    return Masters(
        *run_concurrently(
            _get_session(), partial(load_master, _build_raw_folder(arguments)), MASTERS
        )
    )


def _build_run_options(arguments: Namespace) -> RunOptions:
    skip_faulty_days = getattr(arguments, "skip_faulty_days", False)
    return RunOptions(strict=arguments.strict, skip_faulty_days=skip_faulty_days)


def _build_loader(arguments: Namespace) -> Loader:
    logs = CsvLogs.in_folder(_build_raw_folder(arguments))
    return Loader(
        _build_store(arguments),
        logs,
        _load_masters(arguments),
        _build_run_options(arguments),
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.out:
        df.write.parquet(arguments.out)
    else:
        df.show()


def _print_json(payload: Any) -> None:
    print(json.dumps(payload, indent=2, default=str))


def _build_parser() -> ArgumentParser:
    store_args, strict_args, skip_args, date_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    store_args.add_argument("--root", required=True, help="folder of the store")
    store_args.add_argument(
        "--raw", help="folder of the masters and daily logs (default: ROOT/raw)"
    )
    store_args.add_argument(
        "--exports", help="a new store's folder for CSV (default: ROOT/exports)"
    )
    for feed in FEEDS:
        store_args.add_argument(
            f"--{feed.name}-field",
            action="append",
            default=[],
            metavar="NAME",
            help=f"keep this added text column of the {feed.name} files; may be repeated",
        )
    strict_args.add_argument(
        "--strict",
        action=BooleanOptionalAction,
        help="reject nulls in required fields (default: as the store did last)",
    )
    skip_args.add_argument(
        "--skip-faulty-days",
        action="store_true",
        help="leave out days with missing or bad files",
    )
    date_args.add_argument(
        "--start-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    date_args.add_argument("--days", default=1, type=int, help="length of the range")
    output_args.add_argument(
        "--out", help="new folder for the result (default: show its first rows)"
    )

    parser = ArgumentParser(prog="playledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("check-files", _check_files, store_args, date_args, output_args)
    load_parser = add_command(
        "load", _load, store_args, date_args, strict_args, skip_args
    )
    load_parser.add_argument(
        "--mode", default=RunMode.INCREMENTAL, type=RunMode, choices=LOAD_MODES
    )

    catch_up_parser = add_command(
        "catch-up", _load_pending_days, store_args, strict_args, skip_args
    )
    catch_up_parser.add_argument(
        "--retries", default=2, type=int, help="further attempts per day"
    )
    catch_up_parser.add_argument(
        "--pause", default=300, type=float, help="seconds between attempts"
    )

    add_command("status", _show_status, store_args)
    add_command("restate", _restate, store_args, strict_args)
    add_command("release-quarantine", _release_quarantine, store_args, strict_args)
    add_command("audit", _audit, store_args, strict_args)
    erase_parser = add_command("erase", _erase, store_args)
    erase_parser.add_argument(
        "--ids", required=True, help="text file with one customer id per line"
    )
    compact_parser = add_command("compact", _compact, store_args)
    compact_parser.add_argument(
        "--through", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    compact_parser.add_argument(
        "--target-bytes", default=TARGET_FILE_BYTES, type=int, help="of each file"
    )

    stream_parser = add_command("stream", _stream, store_args)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream_parser.add_argument(
        "--every", help='such as "10 minutes" (default: take what is there, stop)'
    )

    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of source tables, or a store's root"
    )
    add_command("queries", _queries)
    return parser
