"""Query wrappers for the batch jobs: each takes a session and data directory and returns a DataFrame.

Job output is written to a new directory under ``spark.checkpoint.dir``. Call the jobs directly
to choose the output directory, format or months.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.changes import month_code_of
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.operators.joins import union_all
from tallydesk.plans import answers, exports, final_tables, report, uploads
from tallydesk.plans.final_tables import (
    final_path,
    publish_final_tables,
    read_final_table,
)
from tallydesk.plans.gate import InvalidActionsError
from tallydesk.plans.incremental import StoredStar, StoredTable, backfill
from tallydesk.plans.net_changes import write_net_change_file
from tallydesk.plans.report_refresh import MonthlyReport, month_in
from tallydesk.plans.retention import purge_expired
from tallydesk.plans.star import SourceStarSchema, open_star_schema
from tallydesk.schema import (
    AGENTS,
    CATEGORIES,
    CENTERS,
    INTERACTIONS,
    NUMBER,
    TABLES,
    TEXT,
    Table,
)
from tallydesk.session import parallel_map
from tallydesk.sources.csv_export import export_as_csv
from tallydesk.sources.csv_files import read_csv
from tallydesk.sources.deliveries import CsvSource, open_source
from tallydesk.sources.files import join
from tallydesk.sources.formats import FORMATS, read_table
from tallydesk.sources.inbox import read_inbox
from tallydesk.sources.workspace import new_scratch_path

# The change files that complete the first quarter of 2025; the snapshots end with January.
FIRST_QUARTER = "202502, 202503"
RETENTION_CUTOFF = datetime(2025, 1, 1, tzinfo=ZoneInfo(LOCAL_ZONE))

_VALIDATION_SCHEMA = pa.schema(
    {
        "month_list": pa.string(),
        "selected_files": pa.int64(),
        "invalid_rows": pa.int64(),
        "status": pa.string(),
        "first_bad_file": pa.string(),
        "final_interactions": pa.int64(),
    }
)


def build_final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four final tables as CSV from all CSV change files, quarantining invalid changes.

    Returns the published interactions, with timestamps as local-time strings.
    """
    out_dir = _publish(spark, _ensure_csv_layout(spark, data_dir), "csv")
    numeric_types = dict.fromkeys(INTERACTIONS.columns_of(NUMBER), NUMBER)
    return read_table(spark, final_path(out_dir, INTERACTIONS, "csv"), numeric_types)


def build_final_tables_for_months(
    spark: SparkSession, data_dir: str, months: str = FIRST_QUARTER
) -> DataFrame:
    """Publish final tables as Parquet from the CSV files for ``months``; return the interactions."""
    out_dir = _publish(spark, _ensure_csv_layout(spark, data_dir), "parquet", months)
    return read_final_table(spark, out_dir, INTERACTIONS, "parquet")


def final_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes to the agents table, publish it as JSON, and return it."""
    out_dir = _publish(spark, data_dir, "json", tables=(AGENTS,))
    return read_final_table(spark, out_dir, AGENTS, "json")


def final_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the center and category lookup tables as CSV, and return their union."""
    tables = (CENTERS, CATEGORIES)
    out_dir = _publish(spark, data_dir, "csv", tables=tables)
    return union_all(
        read_final_table(spark, out_dir, table, "csv")
        .selectExpr(f"'{table.name}'", *table.columns)
        .toDF("table_name", "id", "name", "detail")
        for table in tables
    )


def support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final tables as CSV, build the report from those files, and return it."""
    return report.build_report(
        spark, _publish(spark, data_dir, "csv"), new_scratch_path(spark, "report")
    )


def interactions_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of interactions per center, from the stored report."""
    return answers.interactions_by_center(_materialize_report(spark, data_dir))


def busiest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most interactions, from the stored report."""
    return answers.busiest_month(_materialize_report(spark, data_dir))


def longest_avg_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center with the longest average call, from the stored report."""
    return answers.longest_avg_call(_materialize_report(spark, data_dir))


def files_to_answers(
    spark: SparkSession, data_dir: str, months: str = FIRST_QUARTER
) -> DataFrame:
    """Run all three stages, exchanging data only through CSV files, and return all answers."""
    out_dir = _publish(spark, _ensure_csv_layout(spark, data_dir), "csv", months)
    report_dir = new_scratch_path(spark, "report")
    report.build_report(spark, out_dir, report_dir)
    return answers.answer_questions(spark, report.report_path(report_dir))


def report_in_every_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final tables in each format and return the union of the resulting reports.

    The changes are replayed once; the text formats are written from the Parquet tables.
    """
    out_dir = _publish(spark, data_dir, "parquet")
    report_dir = new_scratch_path(spark, "report")
    final_dfs = {
        table: read_final_table(spark, out_dir, table, "parquet") for table in TABLES
    }

    def build_report_for_format(file_format: str) -> DataFrame:
        if file_format != "parquet":
            publish_final_tables(spark, final_dfs.get, out_dir, file_format)
        report_df = report.build_report(spark, out_dir, report_dir, file_format)
        return report_df.selectExpr(f"'{file_format}' AS format", "*")

    return union_all(parallel_map(spark, build_report_for_format, FORMATS))


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current interactions, each with its source file and action."""
    current_df = open_star_schema(spark, data_dir).surviving(INTERACTIONS)
    return current_df.selectExpr(
        *INTERACTIONS.columns, "file_name AS source_file", "action"
    )


def incremental_merge_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all change files one at a time over three runs; return the published interactions.

    The first run stops with each table's middle file staged but uncommitted, the second completes
    the merge, and the third is a no-op.
    """
    work_dir = new_scratch_path(spark, "incremental-merge")
    source = open_star_schema(spark, data_dir)
    files_per_table = parallel_map(spark, source.deliveries.file_names, TABLES)
    middle_files = {names[len(names) // 2] for names in files_per_table if names}

    stored = StoredStar(spark, join(work_dir, "state"))
    stored.merge_new_files(
        source, should_stop=lambda file_name: file_name in middle_files
    )
    stored.merge_new_files(source)
    stored.merge_new_files(source)

    out_dir = join(work_dir, "output")
    publish_final_tables(spark, stored.final, out_dir, "parquet")
    return read_final_table(spark, out_dir, INTERACTIONS, "parquet")


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report without the latest month's files, refresh it with them, and return it.

    ``month_changed`` flags the months rewritten by the refresh.
    """
    source = open_star_schema(spark, data_dir)
    month_codes = filter(
        None, map(month_code_of, source.deliveries.file_names(INTERACTIONS))
    )
    initial_source = open_source(
        spark, data_dir, skipped_months=max(month_codes, default="")
    )
    stored = MonthlyReport(spark, new_scratch_path(spark, "report-refresh"))
    stored.refresh(SourceStarSchema(initial_source))
    changed_months = stored.refresh(source).months
    return stored.read().withColumn("month_changed", month_in(changed_months))


def backfill_skipped_month(
    spark: SparkSession, data_dir: str, month: str = "202504"
) -> DataFrame:
    """Load interactions without one month's files, backfill them, and return the outcome per key."""
    stored = StoredTable(spark, new_scratch_path(spark, "backfill"), INTERACTIONS)
    stored.catch_up(
        SourceStarSchema(open_source(spark, data_dir, skipped_months=month))
    )
    return backfill(stored, open_star_schema(spark, data_dir))


def net_change_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the net interaction changes since the snapshot as one CSV change file; return them."""
    out_dir = new_scratch_path(spark, "net-changes")
    path = write_net_change_file(
        open_star_schema(spark, data_dir), INTERACTIONS, out_dir
    )
    return read_table(spark, path, INTERACTIONS.columns)


def merge_inbox_files(
    spark: SparkSession, data_dir: str, shown: tuple[str, ...] = ("queue_name", "notes")
) -> DataFrame:
    """Merge the CSV uploads into the interactions; return them with the extra columns in ``shown``."""
    current_df = open_star_schema(spark, data_dir).current(INTERACTIONS)
    path = uploads.merge_uploads(
        current_df, read_inbox(spark, data_dir), new_scratch_path(spark, "inbox")
    )
    merged_df = read_table(spark, path, {})
    missing_cols = {
        name: F.lit(None).cast(TEXT) for name in shown if name not in merged_df.columns
    }
    return merged_df.withColumns(missing_cols).select(
        *INTERACTIONS.columns, *shown, "source_file"
    )


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV uploads into one typed table, mapping columns by each file's header."""
    return uploads.load_csv_uploads(
        read_inbox(spark, data_dir), new_scratch_path(spark, "csv-uploads")
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON uploads into one typed table."""
    return uploads.load_json_uploads(
        read_inbox(spark, data_dir), new_scratch_path(spark, "json-uploads")
    )


def strict_run_gate(
    spark: SparkSession,
    data_dir: str,
    month_lists: tuple[str, ...] = (FIRST_QUARTER, "202507", ""),
) -> DataFrame:
    """Try to publish without quarantine, once per month list, and return each validation result."""
    out_dir = new_scratch_path(spark, "strict-run")
    files_per_table = parallel_map(
        spark, open_source(spark, data_dir).file_names, TABLES
    )

    def try_publish(months: str) -> dict[str, str | int]:
        source = open_source(spark, data_dir, months)
        file_count = sum(
            source.selects(name) for names in files_per_table for name in names
        )
        run = {"month_list": months, "selected_files": file_count}
        try:
            stats = final_tables.build_final_tables(
                spark, data_dir, out_dir, "parquet", months
            )
        except InvalidActionsError as error:
            error_details = {
                "invalid_rows": error.invalid_rows,
                "first_bad_file": error.first_file,
            }
            return {**run, "status": "refused", **error_details}
        row_count = stats[INTERACTIONS.name].rows
        return {
            **run,
            "status": "published",
            "invalid_rows": 0,
            "final_interactions": row_count,
        }

    runs = [try_publish(months) for months in month_lists]
    return spark.createDataFrame(pa.Table.from_pylist(runs, _VALIDATION_SCHEMA))


def enriched_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report's labeled detail rows, partitioned by month, and return them."""
    path = join(new_scratch_path(spark, "drill-down"), "enriched_interactions.parquet")
    return exports.publish_drill_down(open_star_schema(spark, data_dir), path)


def unknown_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the final interactions as text, with every blank shown as ``Unknown``."""
    out_dir = new_scratch_path(spark, "text-export")
    return read_csv(
        spark, exports.publish_text_export(open_star_schema(spark, data_dir), out_dir)
    )


def purge_expired_interactions(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Copy the source without interactions that ended before ``cutoff``; return per-file counts."""
    return purge_expired(
        spark, data_dir, cutoff, new_scratch_path(spark, "purged")
    ).counts()


def _ensure_csv_layout(spark: SparkSession, data_dir: str) -> str:
    """Return a directory with the source data in the CSV layout, exporting it if necessary."""
    source = open_source(spark, data_dir)
    if isinstance(source, CsvSource):
        return data_dir
    return export_as_csv(source, new_scratch_path(spark, "csv-data"))


def _publish(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    months: str = "",
    tables: tuple[Table, ...] = TABLES,
) -> str:
    """Build the final tables in a new directory with quarantine enabled, and return its path."""
    out_dir = new_scratch_path(spark, "final-tables")
    final_tables.build_final_tables(
        spark, data_dir, out_dir, file_format, months, quarantine=True, tables=tables
    )
    return out_dir


def _materialize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report_df = report.report_of(open_star_schema(spark, data_dir))
    return report.write_report(report_df, new_scratch_path(spark, "report"))
