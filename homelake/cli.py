"""The command line: one command per job, for a scheduler or a terminal.

The exit status is 1 if a job ran but something in it needs attention, such as a file that could not be landed.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from homelake.catalog import all_queries
from homelake.domain import STUDY_DEPTS, STUDY_END, STUDY_START, STUDY_YEARS
from homelake.operators.frames import MissingColumnsError
from homelake.plans.bronze import certs as bronze_certs
from homelake.plans.bronze.sales import ACCEPTED_SUFFIXES, land_sales_files
from homelake.plans.gold.legacy import read_legacy_gold
from homelake.plans.lake.reports import REPORT_BUILDERS, write_reports
from homelake.plans.lake.stages import LAYERS, Lake
from homelake.plans.silver import national, versions
from homelake.plans.silver.queries import clean_certs
from homelake.plans.silver.sales import quarantine_sales
from homelake.session import build_session
from homelake.sources.compaction import TARGET_FILE_BYTES
from homelake.sources.files import read_drop_folder
from homelake.sources.footers import UnreadableFileError
from homelake.sources.registers import (
    CERT_PAGES,
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
)
from homelake.sources.tables import NotAnOutputFolderError, write_result
from homelake.streaming.pages import load_arriving_pages, load_distinct_certs
from homelake.streaming.registers import (
    keep_gold_current,
    monitor_arrivals,
    track_class_counts,
)
from homelake.streaming.sinks import Streams

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "pages": (load_arriving_pages, [CERT_PAGES]),
    "distinct-certs": (load_distinct_certs, [CERT_PAGES]),
    "class-counts": (track_class_counts, [CERT_RECORDS]),
    "arrivals": (monitor_arrivals, [DEED_RECORDS]),
    "gold": (keep_gold_current, [DEED_RECORDS, CERT_RECORDS]),
}

_OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "a query that the list command shows",
    },
    "feed": {"choices": tuple(_STREAMING_JOBS), "help": "what to keep current"},
    "--data": {"required": True, "metavar": "DIR", "help": "folder of input tables"},
    "--folder": {
        "required": True,
        "metavar": "DIR",
        "help": "folder of pipe-separated sales files",
    },
    "--file": {
        "required": True,
        "metavar": "PATH",
        "help": "the gold file, or the folder that holds it",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size that merged files should have",
    },
    "--output": {
        "metavar": "DIR",
        "help": "store the result as the table NAME in this folder",
    },
    "--lake": {
        "default": "lake",
        "metavar": "DIR",
        "help": "folder of the three layers (default: lake)",
    },
    **{
        f"--{layer}": {
            "metavar": "DIR",
            "help": f"the {layer} layer, if it lies elsewhere",
        }
        for layer in LAYERS
    },
    "--depts": {
        "nargs": "+",
        "default": STUDY_DEPTS,
        "help": "departments of the study",
    },
    "--years": {
        "nargs": "+",
        "type": int,
        "default": STUDY_YEARS,
        "help": "years of the sales files",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": STUDY_START,
        "help": "first day of issue",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": STUDY_END,
        "help": "last day of issue",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC day not yet in gold",
    },
    "--page-size": {
        "type": int,
        "default": bronze_certs.MAX_PAGE_SIZE,
        "help": "most records on a page",
    },
    "--upload": {
        "choices": ("oldest", "newest"),
        "default": "oldest",
        "help": "which file of a year to load",
    },
    "--batch": {
        "type": int,
        "required": True,
        "help": "number of this batch, above all earlier ones",
    },
    "--subjects": {
        "nargs": "+",
        "choices": tuple(REPORT_BUILDERS),
        "default": tuple(REPORT_BUILDERS),
        "help": "what to report on",
    },
    "--interval": {
        "help": "keep running at this interval, such as '5 minutes', instead of ending once caught up"
    },
    "--rows": {"type": int, "default": 20, "help": "rows of the result to show"},
}
_LAKE_OPTIONS = ("--lake", *(f"--{layer}" for layer in LAYERS), "--depts", "--years")


class JobProblem(Exception):
    """A job ran to its end but found something that needs attention."""


def land_sales(lake: Lake, args: Namespace) -> DataFrame:
    """Land the sales files of the input tables in bronze."""
    files = DEED_FILES.read(lake.spark, args.data)
    lines = DEED_LINES.read(lake.spark, args.data)
    return _raise_on_status(
        land_sales_files(files, lines, lake.bronze), "failed", "landing_key"
    )


def land_folder(lake: Lake, args: Namespace) -> DataFrame:
    """Land the sales text files that lie in a folder in bronze."""
    files, lines = read_drop_folder(lake.spark, args.folder, ACCEPTED_SUFFIXES)
    return _raise_on_status(
        land_sales_files(files, lines, lake.bronze), "failed", "landing_key"
    )


def land_pages(lake: Lake, args: Namespace) -> None:
    """Land certificate pages that were pulled earlier in bronze."""
    if n_lost := bronze_certs.land_pages(
        CERT_PAGES.read(lake.spark, args.data), lake.bronze
    ):
        listed = bronze_certs.failed_pages_table(lake.spark, lake.bronze)
        raise JobProblem(
            f"{n_lost} pages could not be landed; {listed.path} names them"
        )


def pull_certs(lake: Lake, args: Namespace) -> DataFrame:
    """Pull the study's certificates from the register and land them in bronze as JSON pages."""
    register = CERT_RECORDS.read(lake.spark, args.data)
    return bronze_certs.ingest_certs(
        register, lake.bronze, lake.depts, args.start, args.end, args.page_size
    )


def load_sales(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild silver sales from one landed file per year."""
    return lake.load_sales(args.upload).read()


def restate_sales(lake: Lake, args: Namespace) -> DataFrame:
    """Replace the silver sales of each year that has been published again."""
    return lake.restate_sales()


def load_certs(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild silver certificates from the landed pages."""
    return lake.load_certs().read()


def load_national(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild both silver tables for all departments from the registers, and quarantine rejected sales."""
    sales = DEED_RECORDS.read(lake.spark, args.data)
    certs = CERT_RECORDS.read(lake.spark, args.data)
    quarantine_sales(sales, lake.silver)
    return national.load_national(sales, certs, lake.silver)


def merge_certs(lake: Lake, args: Namespace) -> DataFrame:
    """Merge a batch of register records into the table of current certificate versions."""
    table = versions.get_current_certs_table(lake.spark, lake.silver)
    versions.merge_certs(table, clean_certs(lake.spark, args.data), args.batch)
    return (
        versions.with_merge_action(table.read(), args.batch).groupBy("action").count()
    )


def publish_gold(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild gold from silver."""
    return lake.publish_gold()


def refresh_gold(lake: Lake, args: Namespace) -> DataFrame:
    """Add what the registers have received since a given day to silver, and recompute the gold cells it touches."""
    since = datetime.combine(args.since, time(), timezone.utc)
    return lake.store.refresh(
        *national.read_arrivals(
            lake.spark, args.data, lambda arrived: arrived >= since
        ),
        lake.silver,
    )


def import_gold(lake: Lake, args: Namespace) -> DataFrame:
    """Make a gold file that was written with pandas the lake's gold table."""
    return lake.store.replace(read_legacy_gold(lake.spark, args.file))


def compact(lake: Lake, args: Namespace) -> DataFrame:
    """Merge the small files of the silver tables."""
    return national.compact_silver(lake.spark, lake.silver, args.file_bytes)


def fit_models(lake: Lake, args: Namespace) -> DataFrame:
    """Fit the hedonic models on national silver and store their premiums and discounts in gold."""
    return lake.publish_models()


def analyse(lake: Lake, args: Namespace) -> DataFrame:
    """Run the nine business analyses and store their results beside gold."""
    return _raise_on_status(lake.analyse(), "error", "analysis")


def dashboard(lake: Lake, args: Namespace) -> DataFrame:
    """Store the dashboard's tables and the CSV export beside gold."""
    return lake.publish_dashboard()


def report(lake: Lake, args: Namespace) -> None:
    """Store and show the quality reports on the lake's layers."""
    for name, table in write_reports(lake, args.subjects).items():
        print(name)
        table.read().show(args.rows, truncate=60)


def check(lake: Lake, args: Namespace) -> None:
    """Check that all expected folders exist and that gold covers exactly the study's departments."""
    if problems := lake.check():
        raise JobProblem("; ".join(problems))


def run(lake: Lake, args: Namespace) -> DataFrame:
    """Take the sales files and certificate pages of the input tables through bronze and silver to gold."""
    if problems := lake.run(
        *(
            table.read(lake.spark, args.data)
            for table in (DEED_FILES, DEED_LINES, CERT_PAGES)
        )
    ):
        raise JobProblem("; ".join(problems))
    return lake.store.read()


def stream(lake: Lake, args: Namespace) -> DataFrame:
    """Take in the files that were added to the input tables since the last start."""
    start, tables = _STREAMING_JOBS[args.feed]
    arriving = [table.stream(lake.spark, args.data) for table in tables]
    scope = {"depts": lake.depts} if CERT_PAGES in tables else {}
    return start(
        *arriving, Streams(lake.silver, lake.gold, args.interval), **scope
    ).wait()


def _raise_on_status(
    outcomes: DataFrame, bad_status: str, name_column: str
) -> DataFrame:
    """``outcomes``, unless one of its rows has ``bad_status``."""
    if bad := outcomes.where(outcomes.status == bad_status).collect():
        raise JobProblem("; ".join(f"{row[name_column]}: {row.message}" for row in bad))
    return outcomes


_LAKE_COMMANDS: dict[Callable[[Lake, Namespace], DataFrame | None], tuple[str, ...]] = {
    run: ("--data",),
    land_sales: ("--data",),
    land_folder: ("--folder",),
    land_pages: ("--data",),
    pull_certs: ("--data", "--start", "--end", "--page-size"),
    load_sales: ("--upload",),
    restate_sales: (),
    load_certs: (),
    load_national: ("--data",),
    merge_certs: ("--data", "--batch"),
    publish_gold: (),
    refresh_gold: ("--data", "--since"),
    import_gold: ("--file",),
    compact: ("--file-bytes",),
    fit_models: (),
    analyse: (),
    dashboard: (),
    report: ("--subjects",),
    check: (),
    stream: ("feed", "--data", "--interval"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="homelake",
        description="A data lake of home sales and energy certificates.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(name: str, summary: str, options: Sequence[str]) -> ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    add("list", "List the queries.", ())
    add(
        "query",
        "Run one query on the input tables.",
        ("name", "--data", "--output", "--rows"),
    )
    for job, options in _LAKE_COMMANDS.items():
        add(
            job.__name__.replace("_", "-"),
            job.__doc__,
            (*options, *_LAKE_OPTIONS, "--rows"),
        ).set_defaults(job=job)
    return parser


def _execute(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.command == "query":
        result = all_queries()[args.name](spark, args.data)
        return (
            write_result(result, f"{args.output}/{args.name}").read()
            if args.output
            else result
        )
    layers = (getattr(args, layer) or f"{args.lake}/{layer}" for layer in LAYERS)
    return args.job(Lake(spark, *layers, args.depts, args.years), args)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("homelake").setLevel(logging.INFO)
    try:
        result = _execute(
            SparkSession.getActiveSession()
            or build_session(conf={"spark.log.level": "WARN"}),
            args,
        )
    except (
        JobProblem,
        MissingColumnsError,
        NotAnOutputFolderError,
        UnreadableFileError,
    ) as problem:
        log.error("%s", problem)
        return 1
    if result is not None:
        result.show(args.rows, truncate=60)
    return 0
