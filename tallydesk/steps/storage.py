"""Steps that load source data and publish tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.cells import parse_columns
from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.plans.final_tables import build_final_tables, read_final_table
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import INTERACTIONS, TABLES, Table
from tallydesk.session import parallel_map
from tallydesk.sources.deliveries import open_source
from tallydesk.sources.files import join
from tallydesk.sources.formats import read_table, write_table
from tallydesk.sources.workspace import new_scratch_path


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct keys and null keys in each table's snapshot."""
    star = open_star_schema(spark, data_dir)
    return _count_keys({table: star.snapshot(table) for table in TABLES})


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the required key and ``action`` columns exist, then count each log's keys."""
    source = open_source(spark, data_dir)
    parallel_map(spark, source.check_columns, TABLES)
    return _count_keys(
        {table: parse_columns(source.change_log(table), {}) for table in TABLES}
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current interactions as CSV and read them back."""
    return _publish_and_read(spark, data_dir, "csv")


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current interactions as JSON and read them back."""
    return _publish_and_read(spark, data_dir, "json")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current interactions as Parquet and read them back."""
    return _publish_and_read(spark, data_dir, "parquet")


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four final tables and return the row and key counts of each output."""
    out_dir = new_scratch_path(spark, "final-tables")
    build_final_tables(spark, data_dir, out_dir, "parquet", quarantine=True)
    final_dfs = {
        table: read_final_table(spark, out_dir, table, "parquet") for table in TABLES
    }
    return _count_keys(final_dfs)


def _publish_and_read(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    path = join(
        new_scratch_path(spark, "current"), f"{INTERACTIONS.name}.{file_format}"
    )
    write_table(
        open_star_schema(spark, data_dir).current(INTERACTIONS), path, compact=True
    )
    return read_table(spark, path, INTERACTIONS.columns)


def _count_keys(dfs_by_table: dict[Table, DataFrame]) -> DataFrame:
    keys_df = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", f"{table.key} AS id")
        for table, df in dfs_by_table.items()
    )
    count_exprs = aliased_exprs(
        row_count="count(*)",
        distinct_keys="count(DISTINCT id)",
        missing_keys="count_if(id IS NULL)",
    )
    return keys_df.groupBy("table_name").agg(*count_exprs)
