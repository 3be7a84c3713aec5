"""Keep contact-center tables current from change files, and report on them."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallydesk.analytics import queries as analytics
from tallydesk.audits import queries as audits
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.models import queries as models
from tallydesk.plans import queries as jobs
from tallydesk.plans.answers import answer_questions
from tallydesk.plans.final_tables import (
    HalfPublishedError,
    build_final_tables,
    publish_final_tables,
    quarantine_path,
)
from tallydesk.plans.gate import InvalidActionsError
from tallydesk.plans.incremental import IngestCounts, RedeliveryError, StoredStar
from tallydesk.plans.report import build_report, report_path
from tallydesk.plans.report_refresh import REPORTED_TABLES, MonthlyReport
from tallydesk.plans.retention import purge_expired
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import TABLES, MissingColumnError, Table
from tallydesk.session import build_session
from tallydesk.sources.formats import (
    FORMATS,
    UnsupportedFormatError,
    infer_format,
    write_table,
)
from tallydesk.steps import changes, cleaning, reporting, storage
from tallydesk.streaming import queries as streams
from tallydesk.streaming.catalog import JOBS, run_stream_job

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    audits,
    analytics,
    models,
    streams,
    storage,
    changes,
    cleaning,
    reporting,
)
_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    HalfPublishedError,
    InvalidActionsError,
    MissingColumnError,
    RedeliveryError,
    UnsupportedFormatError,
)

_OPTIONS = {
    "--data-dir": {
        "required": True,
        "help": "the folder with the snapshots and change files",
    },
    "--final-dir": {"required": True, "help": "the folder of the final tables"},
    "--report-dir": {"required": True, "help": "the folder of the report"},
    "--state-dir": {
        "required": True,
        "help": "the folder that keeps the state between runs",
    },
    "--purged-dir": {
        "required": True,
        "help": "the new data folder, without expired interactions",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a local date or time",
    },
    "--output": {
        "help": "write the result here, as the extension says, instead of a preview"
    },
    "--every": {
        "help": "keep running, and look for new files at this interval, like '1 minute'"
    },
    "--format": {"default": "csv", "choices": FORMATS},
    "--months": {
        "default": "",
        "help": "month codes to apply, like '202502, 202503'; default all",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set invalid changes aside and carry on",
    },
    "--zone": {
        "default": LOCAL_ZONE,
        "help": "the time zone of months and published times",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 for invalid input, otherwise 0."""
    options = _build_parser().parse_args(argv)
    try:
        if output_path := vars(options).get("output"):
            infer_format(output_path)
        options.run(build_session(), options)
    except _USER_ERRORS as user_error:
        print(f"refused: {user_error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def get_all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _final_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the change files to the snapshots and publish the four final tables."""
    published_tables = build_final_tables(
        spark,
        options.data_dir,
        options.final_dir,
        options.format,
        options.months,
        quarantine=options.quarantine,
        zone=options.zone,
    )
    for name, table in published_tables.items():
        print(f"{name}: {table.rows} rows")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the monthly report from the final tables."""
    build_report(
        spark, options.final_dir, options.report_dir, options.format, options.zone
    )
    print(report_path(options.report_dir, options.format))


def _answers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the business questions from the report."""
    answers = answer_questions(spark, report_path(options.report_dir, options.format))
    for question, subject, value in answers.orderBy(
        "question", "subject"
    ).toLocalIterator():
        print(question, subject, value, sep="\t")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new and corrected files into stored tables, and publish the final tables."""
    stored_star = StoredStar(spark, options.state_dir)
    ingest_counts = stored_star.merge_new_files(
        open_star_schema(spark, options.data_dir, options.months)
    )
    _report_ingestion(
        ingest_counts, stored_star, TABLES, options.final_dir, options.format
    )
    publish_final_tables(
        spark, stored_star.final, options.final_dir, options.format, options.zone
    )


def _refresh_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new and corrected files into the monthly report, rewriting only changed months."""
    monthly_report = MonthlyReport(spark, options.report_dir, options.zone)
    changed_months, ingest_counts = monthly_report.refresh(
        open_star_schema(spark, options.data_dir)
    )
    _report_ingestion(
        ingest_counts, monthly_report, REPORTED_TABLES, options.report_dir, "csv"
    )
    for month in sorted(changed_months, key=str):
        print(f"rewrote {month or 'the rows without a month'}")


def _report_ingestion(
    ingest_counts: IngestCounts,
    stored_star: StoredStar,
    tables: Sequence[Table],
    out_dir: str,
    file_format: str,
) -> None:
    """Print each ingested file's invalid change count and rewrite the quarantine tables."""
    for file_name, invalid_count in ingest_counts.items():
        print(f"merged {file_name}: {invalid_count} invalid changes quarantined")
    for table in tables if ingest_counts else ():
        write_table(
            stored_star.table(table).quarantine(),
            quarantine_path(out_dir, table, file_format),
        )


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the data folder without the interactions that ended before the cutoff."""
    cutoff = options.cutoff.replace(
        tzinfo=options.cutoff.tzinfo or ZoneInfo(options.zone)
    )
    purge_result = purge_expired(spark, options.data_dir, cutoff, options.purged_dir)
    _write_or_show(purge_result.counts(), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the interaction changes that have arrived since its last run."""
    star = open_star_schema(spark, options.data_dir)
    job = JOBS[options.name](star, options.state_dir)
    run_stream_job(star, job, options.every)
    if options.every:
        spark.streams.awaitAnyTermination()
    _write_or_show(job.read(), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one audit, analysis, model or other query by name."""
    _write_or_show(
        get_all_queries()[options.name](spark, options.data_dir), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_table(df, output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallydesk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    publish_flags = "--data-dir --final-dir --format --months --zone"
    add_command("final-tables", _final_tables, f"{publish_flags} --quarantine")
    add_command("report", _report, "--final-dir --report-dir --format --zone")
    add_command("answers", _answers, "--report-dir --format")
    add_command("merge", _merge, f"{publish_flags} --state-dir")
    add_command("refresh-report", _refresh_report, "--data-dir --report-dir --zone")
    add_command("purge", _purge, "--data-dir --purged-dir --cutoff --zone --output")
    stream_parser = add_command(
        "stream", _stream, "--data-dir --state-dir --every --output"
    )
    stream_parser.add_argument("name", choices=JOBS, metavar="name", help="%(choices)s")
    query_parser = add_command("query", _query, "--data-dir --output")
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    return parser
