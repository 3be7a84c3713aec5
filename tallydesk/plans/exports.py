"""Drill-down and text exports of the final interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.measures import with_month_and_call_flag
from tallydesk.functions.times import LOCAL_ZONE
from tallydesk.plans.final_tables import final_path
from tallydesk.plans.report import with_labels
from tallydesk.plans.star import StarSchema
from tallydesk.schema import CATEGORIES, CENTERS, INTERACTIONS, UNKNOWN
from tallydesk.session import parallel_map
from tallydesk.sources.formats import read_parquet_or_empty, write_table

DRILL_DOWN_COLUMNS = (
    "interaction_id",
    "month",
    "agent_id",
    "contact_center_id",
    "contact_center_name",
    "category_id",
    "department",
    "is_call",
    "call_duration_minutes",
)


def label_interactions(
    interactions: DataFrame,
    centers: DataFrame,
    categories: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Enrich interactions with the report month, dimension labels and ``is_call`` as 1 or 0."""
    flagged = with_month_and_call_flag(interactions, zone)
    return with_labels(
        flagged.withColumn("is_call", F.expr("int(is_call)")), centers, categories
    )


def publish_drill_down(
    star: StarSchema, path: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write the report's detail rows as Parquet, partitioned by month, and read them back.

    Rows are not repartitioned by month first, as that would send a large month to a single task.
    """
    final_dfs = parallel_map(
        star.spark, star.final, (INTERACTIONS, CENTERS, CATEGORIES)
    )
    df = label_interactions(*final_dfs, zone).select(*DRILL_DOWN_COLUMNS)
    writer = df.write.partitionBy("month").option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite")
    return read_parquet_or_empty(df.sparkSession, path, dict(df.dtypes))


def publish_text_export(star: StarSchema, out_dir: str, zone: str = LOCAL_ZONE) -> str:
    """Publish final interactions as CSV, extending the ``Unknown`` fill to numbers and timestamps.

    The export can be used in place of the final table: the report reads those values back as null.
    """
    path = final_path(out_dir, INTERACTIONS, "csv")
    null_value = UNKNOWN if star.fills_blanks(INTERACTIONS) else ""
    write_table(star.repair(star.current(INTERACTIONS)), path, zone, null_value)
    return path
