"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vacancyflow import schemas
from vacancyflow.functions.times import on_days
from vacancyflow.jobs import cleaning, daily, ingestion, publishing
from vacancyflow.jobs.archive import DumpArchive
from vacancyflow.jobs.crawl_logs import MergedLog
from vacancyflow.jobs.incremental import (
    ActiveEmployers,
    CurrentVacancies,
    IncrementalSalaryMart,
)
from vacancyflow.jobs.warehouse import Warehouse
from vacancyflow.models import roles, salary
from vacancyflow.models.training import load_model
from vacancyflow.operators.marts import MARTS, SALARY, preview
from vacancyflow.operators.rates import (
    DEFAULT_RATE_DATE,
    MissingRatesError,
    get_rates_for_date,
)
from vacancyflow.plans.catalog import QUERIES
from vacancyflow.session import build_session
from vacancyflow.sinks.files import write_merged, write_report, write_table
from vacancyflow.sinks.marts import MartTarget, mart_target
from vacancyflow.sources.files import (
    MAX_WHOLE_DUMP_BYTES,
    dump_glob,
    read_collector_files,
    read_dump_parts,
    read_rate_file,
    read_raw,
)
from vacancyflow.sources.json_arrays import JsonArrays
from vacancyflow.sources.json_files import JsonFiles
from vacancyflow.sources.tables import infer_parquet_schema, stream_parquet
from vacancyflow.storage import PathOverlapError, require_disjoint_paths
from vacancyflow.streaming.closures import ClosedVacancies
from vacancyflow.streaming.publications import (
    EmployerSessions,
    HourlyPublications,
    SlidingDemand,
)
from vacancyflow.streaming.records import (
    ContinuousCleaning,
    FolderIngestion,
    SalaryMartStream,
)
from vacancyflow.streaming.searches import SearchFailures, SearchProgress
from vacancyflow.versions import UnknownVersionError, VersionedFolder

_JSON_READERS = {"json": JsonFiles, "json-arrays": JsonArrays}
_STREAMS_WITH_RATES = {"cleaned": ContinuousCleaning, "salary-mart": SalaryMartStream}
_RECORD_STREAMS = {
    "hourly": HourlyPublications,
    "sliding-demand": SlidingDemand,
    "sessions": EmployerSessions,
    "closures": ClosedVacancies,
}
_PAGE_STREAMS = {"search-progress": SearchProgress, "search-failures": SearchFailures}


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2023-10-02"
        ) from None


def _parse_named_log(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a name and a path like north=logs/north.parquet"
        )
    return name, path


_DATE_ARG_OPTIONS = {"type": _parse_date, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--input": {"help": "the file or folder to read"},
    "--output": {"help": "the folder to write"},
    "--data": {"help": "a folder that holds the input tables as NAME.parquet"},
    "--logs": {
        "type": _parse_named_log,
        "nargs": "+",
        "metavar": "NAME=PATH",
        "help": "each crawler's log, as Parquet",
    },
    "--table": {
        "help": "a folder that a job replaces, such as a mart or a day of the merged history"
    },
    "--roll-back": {"metavar": "VERSION", "help": "bring this earlier content back"},
    "--report": {"help": "the folder for the report of problems"},
    "--model": {"help": "the folder of the saved model"},
    "--rates": {"help": "a Parquet table of rate sheets, or one sheet as an .xml file"},
    "--rate-date": {
        **_DATE_ARG_OPTIONS,
        "default": DEFAULT_RATE_DATE,
        "help": "the day whose rates convert salaries",
    },
    "--run-date": {**_DATE_ARG_OPTIONS, "help": "the day that the run stands for"},
    "--days": {
        **_DATE_ARG_OPTIONS,
        "nargs": "+",
        "help": "the days to process; all by default",
    },
    "--first": {**_DATE_ARG_OPTIONS, "help": "the first day to process"},
    "--last": {**_DATE_ARG_OPTIONS, "help": "the last day to process"},
    "--resume": {
        "action": "store_true",
        "help": "skip the days that are already there",
    },
    "--split-above": {
        "type": int,
        "default": MAX_WHOLE_DUMP_BYTES,
        "metavar": "BYTES",
        "help": "share a dump file of more than this size among many tasks",
    },
    "--input-format": {
        "choices": ["json", "json-arrays", "json-lines", "parquet", "orc"],
        "default": "json",
        "help": "json takes any layout and reports damage; json-arrays also splits an array on one very long line; "
        "json-lines infers a schema and stops at damage",
    },
    "--cleaned-format": {"choices": ["csv", "parquet", "orc"], "default": "csv"},
    "--target": {"help": "a folder or a jdbc: URL for the marts"},
    "--jdbc-properties": {
        "type": Path,
        "help": "a JSON file with user, password and other JDBC options",
    },
    "--marts": {
        "nargs": "+",
        "choices": [mart.name for mart in MARTS],
        "help": "all by default",
    },
    "--every": {
        "help": 'keep running at this interval, like "5 minutes"; by default catch up and stop'
    },
}


def _rates(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.rates is None:
        raise SystemExit("this job converts salaries and needs --rates")
    if args.rates.endswith(".xml"):
        return get_rates_for_date(
            read_rate_file(spark, args.rates, args.rate_date), args.rate_date
        )
    return get_rates_for_date(spark.read.parquet(args.rates), args.rate_date)


def _build_target(args: Namespace) -> MartTarget:
    return mart_target(
        args.target,
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else None,
    )


def _files(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
    split_above: int | None = None,
) -> DataFrame:
    """Read dump files from a Parquet table, the output of `land` or `archive`, or raw collector directories.

    If `split_above` is set, collector files larger than that many bytes are split into multiple rows.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    landing_table = ingestion.landing_table(spark, path)
    if landing_table.batches():
        return landing_table.read()
    dump_archive = DumpArchive(spark, path)
    if dump_archive.files.batches():
        return dump_archive.restore_files(start_date, end_date)
    if split_above is not None:
        return read_dump_parts(
            spark, path, dump_glob(start_date, end_date), split_above
        )
    return read_collector_files(spark, path, dump_glob(start_date, end_date))


def _pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the search log from a Parquet table or the output of `merge-logs`."""
    merged_log = MergedLog(spark, path)
    return merged_log.pages() if merged_log.runs() else spark.read.parquet(path)


def _read_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    raw_df = read_raw(spark, args.input, "parquet")
    return raw_df.where(on_days("dump_date", args.days)) if args.days else raw_df


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: extract dumps from the search log, land and clean them, and publish the salary mart."""
    pages_df = _pages(spark, args.input)
    folders = daily.DailyFolders.under(args.output)
    daily.run_daily_pipeline(
        pages_df, _rates(spark, args), folders, _build_target(args), args.days
    )


def merge_logs(spark: SparkSession, args: Namespace) -> None:
    """Append new pages from multiple crawler logs to a merged log, keeping each crawler's searches distinct."""
    if len(dict(args.logs)) < len(args.logs):
        raise SystemExit("every log needs a name of its own")
    MergedLog(spark, args.output).merge(
        {name: spark.read.parquet(path) for name, path in args.logs}
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Write one JSON dump per crawl day from the search log."""
    ingestion.extract_dumps(
        _pages(spark, args.input), args.output, args.report, args.days
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy new collector dumps to the landing table in shared storage."""
    ingestion.land_dumps(_files(spark, args.input), args.output)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the merged JSON history with the records from all collector dumps."""
    ingestion.merge_dumps(
        _files(spark, args.input, split_above=args.split_above),
        args.output,
        args.report,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a Parquet table of raw records as a JSON history partitioned by date."""
    ingestion.export_dumps(read_raw(spark, args.input, "parquet"), args.output)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add new collector dumps to an archive with record-level deduplication."""
    DumpArchive(spark, args.output).add(_files(spark, args.input))


def _open_existing_archive(spark: SparkSession, path: str) -> DumpArchive:
    dump_archive = DumpArchive(spark, path)
    if not dump_archive.files.batches():
        raise SystemExit(f"{path} holds no archive")
    return dump_archive


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore archived dumps, optionally within a date range, as a JSON history partitioned by date."""
    write_merged(
        _open_existing_archive(spark, args.input).restore(args.first, args.last),
        args.output,
        "dump_date",
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Check every archived record against its digest, and fail if a dump can no longer be restored."""
    write_report(
        _open_existing_archive(spark, args.input).faults(),
        args.report,
        "dumps that cannot be restored",
    )
    if not spark.read.text(args.report).isEmpty():
        raise SystemExit(f"the archive is damaged; see {args.report}")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the records from each new dump file exactly once."""
    job = FolderIngestion(spark, args.output, args.input)
    job.run(job.arrivals(), args.every)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw records and write the 13-column table for the run date."""
    clean_args = _rates(spark, args), args.output, args.run_date, args.cleaned_format
    if args.input_format in _JSON_READERS:
        cleaning.clean_json_files(
            spark, args.input, *clean_args, reader=_JSON_READERS[args.input_format]
        )
    else:
        cleaning.clean_batch(
            read_raw(spark, args.input, args.input_format.removesuffix("-lines")),
            *clean_args,
        )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Clean the collector dumps in a date range and write CSV output partitioned by date."""
    files_df = _files(spark, args.input, args.first, args.last, args.split_above)
    rates_df = _rates(spark, args)
    cleaning.clean_dump_files(
        files_df, rates_df, args.output, args.report, args.first, args.last, args.resume
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the marts from a run's cleaned table and show a reconciliation summary."""
    marts = [mart for mart in MARTS if mart.name in (args.marts or [mart.name])]
    target = _build_target(args)
    publishing.publish_run(
        spark, args.input, args.run_date, target, marts, args.cleaned_format
    )
    if SALARY in marts:
        preview(publishing.read_mart(spark, target, SALARY)).show()
    publishing.reconcile(spark, target, marts).show(truncate=False)


def update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the current vacancies, salary mart, warehouse or employer summaries from dumps."""
    dumps_df = _read_dumps(spark, args)
    if args.name == "current":
        CurrentVacancies(spark, args.output).merge(dumps_df)
    elif args.name == "salary-mart":
        IncrementalSalaryMart(spark, args.output).apply(dumps_df, _rates(spark, args))
    elif args.name == "warehouse":
        Warehouse(spark, args.output).load(dumps_df, _rates(spark, args))
    else:
        ActiveEmployers(spark, args.output).add(dumps_df)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a Parquet source directory of raw records or search pages."""
    if args.name in _STREAMS_WITH_RATES:
        job = _STREAMS_WITH_RATES[args.name](spark, args.output, _rates(spark, args))
    else:
        job = (_RECORD_STREAMS | _PAGE_STREAMS)[args.name](spark, args.output)
    schema = (
        schemas.SEARCH_PAGES if args.name in _PAGE_STREAMS else schemas.RAW_VACANCIES
    )
    job.run(
        stream_parquet(
            spark, args.input, infer_parquet_schema(spark, args.input, schema)
        ),
        args.every,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the salary or role model on raw records and save it with its test error."""
    if args.name == "salary":
        salary.train_and_score(
            _read_dumps(spark, args), _rates(spark, args), args.model
        )
    else:
        roles.train_and_score(_read_dumps(spark, args), args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score raw records with a saved model."""
    model = load_model(args.model)
    dumps_df = _read_dumps(spark, args)
    if args.name == "salary":
        write_table(
            salary.score(
                model, salary.build_salary_examples(dumps_df, _rates(spark, args))
            ),
            args.output,
        )
    else:
        write_table(
            roles.score(model, roles.build_role_examples(dumps_df)), args.output
        )


def versions(spark: SparkSession, args: Namespace) -> None:
    """Optionally roll back a table, then list its previous and expired versions."""
    folder = VersionedFolder(spark, args.table)
    if args.roll_back:
        folder.roll_back(args.roll_back)
    for version in folder.versions():
        print("version", version)
    for path in folder.expired():
        print("expired", path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data directory, and write the result as Parquet or show its first rows."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="vacancyflow", description="Job-vacancy pipelines and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Callable,
        required: str,
        optional: str = "",
        choices: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                option, required=option in required.split(), **_OPTIONS[option]
            )

    add_command(
        "daily",
        run_daily,
        "--input --rates --output --target",
        "--days --rate-date --jdbc-properties",
    )
    add_command("merge-logs", merge_logs, "--logs --output")
    add_command("extract", extract, "--input --output --report", "--days")
    add_command("land", land, "--input --output")
    add_command("merge", merge, "--input --output --report", "--split-above")
    add_command("export", export, "--input --output")
    add_command("archive", archive, "--input --output")
    add_command("restore", restore, "--input --output", "--first --last")
    add_command("verify", verify, "--input --report")
    add_command("ingest", ingest, "--input --output", "--every")
    format_options = "--input-format --cleaned-format"
    add_command(
        "clean",
        clean,
        "--input --rates --output --run-date",
        f"--rate-date {format_options}",
    )
    range_options = "--first --last --resume"
    add_command(
        "backfill",
        backfill,
        "--input --rates --output --report",
        f"{range_options} --rate-date --split-above",
    )
    add_command(
        "publish",
        publish,
        "--input --run-date --target",
        "--marts --cleaned-format --jdbc-properties",
    )
    table_names = ["current", "salary-mart", "warehouse", "employers"]
    add_command(
        "update", update, "--input --output", "--days --rates --rate-date", table_names
    )
    stream_names = [*_STREAMS_WITH_RATES, *_RECORD_STREAMS, *_PAGE_STREAMS]
    add_command(
        "stream",
        stream,
        "--input --output",
        "--every --rates --rate-date",
        stream_names,
    )
    add_command(
        "train",
        train,
        "--input --model",
        "--days --rates --rate-date",
        ["salary", "role"],
    )
    add_command(
        "score",
        score,
        "--input --model --output",
        "--days --rates --rate-date",
        ["salary", "role"],
    )
    add_command("versions", versions, "--table", "--roll-back")
    add_command("query", query, "--data", "--output", list(QUERIES))
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    options = vars(args)
    sources = [
        *map(options.get, ("input", "data", "rates")),
        *dict(options.get("logs", ())).values(),
    ]
    for source in filter(None, sources):
        for target in filter(None, map(options.get, ("output", "report"))):
            require_disjoint_paths(spark, source, target)
    args.run(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Input and output paths must not overlap."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vacancyflow").setLevel(logging.INFO)
    try:
        _run(
            SparkSession.getActiveSession()
            or build_session(f"vacancyflow {args.command}"),
            args,
        )
    except (
        MissingRatesError,
        PathOverlapError,
        UnknownVersionError,
        schemas.SchemaError,
    ) as error:
        raise SystemExit(f"vacancyflow {args.command}: {error}") from None
