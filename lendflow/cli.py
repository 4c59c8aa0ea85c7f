"""Reports, notices, exports and feeds from a library's circulation data."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys
import traceback
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from lendflow.errors import LendflowError
from lendflow.functions.dates import start_of_day
from lendflow.jobs import JOBS, STREAM_JOBS
from lendflow.plans.exports import checkouts, collection
from lendflow.plans.exports.delivery import Delivery, partner_files
from lendflow.plans.feeds.site import Site
from lendflow.plans.feeds.static_site import publish_site
from lendflow.plans.loads.extract import extract_table
from lendflow.plans.nightly import DAILY_JOBS, run_pending_jobs
from lendflow.plans.notices.daily_run import notice_run
from lendflow.plans.notices.polling import HoldPoller
from lendflow.plans.provider.fetching import extended_log, fetch_missing
from lendflow.plans.provider.responses import upsert_response_cache
from lendflow.plans.retention import find_expired_outputs
from lendflow.session import build_session
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.database import Database
from lendflow.sources.provider import FetchPolicy, HttpTransport
from lendflow.sources.schemas import SCHEMAS
from lendflow.sources.tables import Tables
from lendflow.streaming.arrivals import read_inbox
from lendflow.streaming.replay import running

# Credentials come from the environment, so that they appear in no command line or settings file.
CREDENTIAL_ENV_VARS = {"user": "LENDFLOW_DB_USER", "password": "LENDFLOW_DB_PASSWORD"}
PREVIEW_ROWS = 20


class Invocation:
    """What a command works with, built from its arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.outputs = OutputFolder(spark, args.output)

    @property
    def tables(self) -> Tables:
        """The input tables."""
        return Tables(self.spark, *self.args.input)

    @property
    def settings(self) -> Settings:
        """The settings file's values, for the given day."""
        base = (
            Settings.from_file(self.args.settings) if self.args.settings else DEFAULTS
        )
        return replace(base, as_of=getattr(self.args, "day", base.as_of))


def run(call: Invocation) -> None:
    """Run one job and store its result as a table under <output>/results."""
    job = JOBS[call.args.job]
    offered = {"settings": call.settings, "out": call.outputs.root}
    accepted = {
        k: v for k, v in offered.items() if k in inspect.signature(job).parameters
    }
    results = call.outputs.folder("results")
    stored = results.write_table(
        call.args.job, job(call.spark, call.tables, **accepted)
    )
    print(f"{stored.count()} rows in {results.current(call.args.job)}")


def nightly(call: Invocation) -> None:
    """Run the daily jobs that the day's ledger does not list yet."""
    ledger = run_pending_jobs(call.tables, call.outputs, call.settings, call.args.jobs)
    ledger.sort("attempt", "job").show(PREVIEW_ROWS, truncate=False)


def notices(call: Invocation) -> None:
    """Archive earlier notices and write the day's pickup, overdue and renewal notices."""
    stored = notice_run(
        call.spark, call.tables, call.settings, call.outputs.root, days=1
    )
    stored.sort(stored.run_day.desc(), "name").show(PREVIEW_ROWS, truncate=False)


def poll(call: Invocation) -> None:
    """Queue confirmations for the holds that were placed since the previous poll."""
    poller = HoldPoller(call.outputs, call.settings)
    if call.args.start:
        poller.start_from(start_of_day(call.args.start))
    poller.poll(call.tables, datetime.now(UTC))
    number, mark = poller.saved_mark()
    print(f"poll {number} confirmed the holds up to {mark}")


def stream(call: Invocation) -> None:
    """Run a streaming job on the loads that arrive in an inbox, resuming where it stopped."""
    job = STREAM_JOBS[call.args.job](call.outputs.folder(call.args.job), call.settings)
    streams = {
        name: read_inbox(call.spark, call.args.inbox, name) for name in job.streamed
    }
    with running(job, call.tables.replace(**streams)) as queries:
        for query in queries:
            query.processAllAvailable()
        if not call.args.once:
            call.spark.streams.awaitAnyTermination()


def extract(call: Invocation) -> None:
    """Copy one input table out of the source database."""
    args = call.args
    variables = CREDENTIAL_ENV_VARS.items()
    login = {
        option: os.environ[name] for option, name in variables if name in os.environ
    }
    rows = extract_table(
        Database(args.url, login),
        call.outputs,
        args.table,
        args.day,
        args.source_table,
        args.slice_column,
        args.slices,
    )
    print(f"{rows.count()} rows of {args.table} extracted")


def fetch(call: Invocation) -> None:
    """Fetch missing covers and summaries, and refresh <output>/provider_cache with them."""
    policy = FetchPolicy(call.args.rate, call.args.connections)
    fetched = fetch_missing(
        call.tables, call.outputs, HttpTransport(), policy, call.settings
    )
    upsert_response_cache(call.outputs, extended_log(call.tables, call.outputs))
    print(
        f"{fetched.count()} fetches, of which {fetched.filter('n_bytes IS NULL').count()} failed"
    )


def release(call: Invocation) -> None:
    """Release the day's search lists, feeds and galleries to the site in <output>, all or none."""
    site = Site(call.outputs)
    site.release(call.tables, call.settings)
    print(f"{len(site.current()['documents'])} documents released")


def locate(call: Invocation) -> None:
    """Print the file that now stands behind an address of the site, such as comics.xml."""
    print(Site(call.outputs).locate(call.args.address))


def publish(call: Invocation) -> None:
    """Put the day's search lists, feeds and galleries straight into <output>, for a web server."""
    print(
        f"{len(publish_site(call.tables, call.outputs.root, call.settings))} documents published"
    )


def deliver(call: Invocation) -> None:
    """Write the day's exports and notices as the files that partners get, and their manifest."""
    Delivery(call.outputs, call.args.day).attempt(
        partner_files(call.tables, call.settings)
    )


def manifest(call: Invocation) -> None:
    """Print the day's files to upload as JSON, each with its destination and parts in order."""
    print(json.dumps(Delivery(call.outputs, call.args.day).manifest(), indent=2))


def reload(call: Invocation) -> None:
    """Load an archive of daily loan exports into the history table."""
    history = checkouts.reload_exports(
        OutputFolder(call.spark, call.args.archive), call.outputs
    )
    print(f"{history.count()} rows in the loan history")


def changes(call: Invocation) -> None:
    """Write what changed between an earlier collection export and the day's."""
    exports = call.outputs.folder(collection.FOLDER)
    print(
        f"{collection.export_changes(exports, call.args.since, call.args.day).count()} changes"
    )


def obsolete(call: Invocation) -> None:
    """List the folders of replaced and retired outputs, which are safe to delete."""
    for path in call.outputs.obsolete():
        print(path)


def expired(call: Invocation) -> None:
    """List the folders of the exports and notices that are past their retention on the day."""
    for output in find_expired_outputs(call.outputs, call.args.day):
        print(output.path)


def build_parser() -> argparse.ArgumentParser:
    """The command line's grammar."""
    parser = argparse.ArgumentParser(prog="lendflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that 'run' accepts.")
    shared = {
        "--input": {
            "required": True,
            "action": "append",
            "help": "folder of tables; repeatable",
        },
        "--day": {"required": True, "type": date.fromisoformat, "help": "business day"},
        "--settings": {"help": "TOML file of settings"},
        "--output": {"required": True, "help": "folder for the outputs"},
    }

    def command(
        handler: Callable[[Invocation], None], *options: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(handler.__name__, help=handler.__doc__)
        sub.set_defaults(handler=handler)
        for option in (*options, "--output"):
            sub.add_argument(option, **shared[option])
        return sub

    daily = ("--input", "--day", "--settings")
    command(run, *daily).add_argument("job", choices=JOBS, metavar="job")
    command(nightly, *daily).add_argument(
        "--jobs", nargs="+", choices=DAILY_JOBS, default=list(DAILY_JOBS), metavar="JOB"
    )
    command(notices, *daily)
    command(poll, "--input", "--settings").add_argument(
        "--start",
        type=date.fromisoformat,
        help="day from which the very first poll confirms",
    )

    sub = command(stream, "--input", "--settings")
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    sub.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )

    sub = command(extract, "--day")
    sub.add_argument("table", choices=SCHEMAS)
    sub.add_argument("--url", required=True, help="JDBC URL")
    sub.add_argument(
        "--source-table", help="the table's name in the database, if it differs"
    )
    sub.add_argument("--slice-column", help="whole-number column to slice by")
    sub.add_argument("--slices", type=int, default=8)

    sub = command(fetch, *daily)
    sub.add_argument("--rate", type=float, default=FetchPolicy.requests_per_second)
    sub.add_argument("--connections", type=int, default=FetchPolicy.connections)

    command(release, *daily)
    command(locate).add_argument("address")
    command(publish, *daily)
    command(deliver, *daily)
    command(manifest, "--day")
    command(reload).add_argument(
        "--archive", required=True, help="folder of daily loan exports"
    )
    command(changes, "--day").add_argument(
        "--since", required=True, type=date.fromisoformat
    )
    command(obsolete)
    command(expired, "--day")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it, or any job in it, failed."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    try:
        args.handler(Invocation(build_session(f"lendflow {args.command}"), args))
    except LendflowError as error:
        if error.__cause__:
            traceback.print_exception(error.__cause__)
        print(f"lendflow: {error}", file=sys.stderr)
        return 1
    return 0
