"""Analytics queries. Each takes a Spark session and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydesk.analytics import agents, calls, customers, volume, workload
from tallydesk.plans.report import report_of
from tallydesk.plans.star import open_star_schema
from tallydesk.schema import AGENTS, CATEGORIES, CENTERS
from tallydesk.sources.files import join
from tallydesk.sources.formats import read_parquet_or_empty, write_table
from tallydesk.sources.workspace import materialize, new_scratch_path


def long_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each center's calls above the upper quartile of call duration."""
    star = open_star_schema(spark, data_dir)
    return calls.long_calls(star.measured_interactions(), star.final(CENTERS))


def wrap_up_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how long each center's calls stay open after resolution."""
    star = open_star_schema(spark, data_dir)
    return calls.wrap_up_delay(star.measured_interactions(), star.final(CENTERS))


def agent_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank centers by mean time to resolution and by mean logged call duration."""
    star = open_star_schema(spark, data_dir)
    return calls.agent_work_time(star.measured_interactions(), star.final(CENTERS))


def call_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that are unusually long for their category, with their wrap-up delay."""
    return calls.find_duration_outliers(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def wrap_up_by_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each center's wrap-up delay for rated and unrated calls."""
    return calls.wrap_up_by_survey(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def mix_adjusted_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each center's mean call duration with the mean expected from its category mix."""
    return calls.mix_adjusted_duration(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p75 and p95 of call duration per month and center."""
    return calls.approx_duration_quantiles(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def call_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five calls per month and center for quality review."""
    return calls.sample_calls_for_review(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's monthly volume, work time and satisfaction."""
    star = open_star_schema(spark, data_dir)
    return agents.build_agent_scorecard(
        star.measured_interactions(), star.current(AGENTS)
    )


def tenure_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work time and satisfaction by tenure band to track agents' first-year ramp-up."""
    star = open_star_schema(spark, data_dir)
    return agents.tenure_ramp_up(star.measured_interactions(), star.current(AGENTS))


def agent_daily_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily busy time, merging overlapping intervals."""
    return agents.daily_busy_time(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def double_logged_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate interactions logged under different ids."""
    return agents.find_duplicate_interactions(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def off_assignment_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each center's interactions handled outside the agent's assigned center or category."""
    star = open_star_schema(spark, data_dir)
    return agents.off_assignment_handling(
        star.measured_interactions(), star.current(AGENTS)
    )


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per center and month, then merge them to estimate distinct agents."""
    sketches_df = agents.build_activity_sketches(
        open_star_schema(spark, data_dir).measured_interactions()
    )
    path = join(new_scratch_path(spark, "active-agents"), "activity_sketches.parquet")
    write_table(sketches_df, path)
    return agents.active_agents(
        read_parquet_or_empty(spark, path, dict(sketches_df.dtypes))
    )


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools of centers and agents connected by agent transfers."""
    return agents.staffing_pools(open_star_schema(spark, data_dir).history(AGENTS))


def quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report by calendar quarter, with subtotals by center and a grand total."""
    return volume.quarter_rollup(report_of(open_star_schema(spark, data_dir)))


def answers_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by center, the busiest month and the longest average call per quarter."""
    return volume.answers_by_quarter(
        materialize(report_of(open_star_schema(spark, data_dir)))
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's monthly volume, month-over-month growth and year-to-date total."""
    return volume.month_over_month(report_of(open_star_schema(spark, data_dir)))


def month_boundary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly volumes in UTC with those in local time."""
    return volume.month_boundary_shift(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each center's monthly volume by channel: phone, web, email and other."""
    return volume.channel_mix(open_star_schema(spark, data_dir).measured_interactions())


def top_categories_per_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by interaction count per month and center."""
    star = open_star_schema(spark, data_dir)
    return volume.top_categories(star.measured_interactions(), star.current(CATEGORIES))


def satisfaction_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly satisfaction and response rate by department."""
    star = open_star_schema(spark, data_dir)
    return volume.satisfaction_by_department(
        star.measured_interactions(), star.final(CATEGORIES)
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each center's load by local weekday and hour."""
    return workload.hourly_load_profile(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per center and day."""
    return workload.peak_concurrent_calls(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a center's volume spiked above its baseline for that weekday."""
    return workload.daily_volume_spikes(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def staffing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the agents needed per center and hour to answer 80% of calls within 20 seconds."""
    return workload.staffing_need(
        open_star_schema(spark, data_dir).measured_interactions()
    )


def actual_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each center's hourly staffing need alongside its actual service level."""
    star = open_star_schema(spark, data_dir)
    return customers.actual_service_level(
        star.measured_interactions(), star.contact_log()
    )


def caller_patience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each center's survival curve of wait time before call abandonment."""
    return customers.caller_patience(open_star_schema(spark, data_dir).contact_log())


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-contact resolution: the share of interactions with no repeat within a week."""
    star = open_star_schema(spark, data_dir)
    return customers.repeat_contacts(star.measured_interactions(), star.contact_log())
