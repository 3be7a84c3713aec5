"""Agent analytics: volume, work time, ratings and staffing pools across centers.

Interactions are aggregated per agent before they are joined to the agent dimension, so an
automated agent with a large share of all rows does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import aliased_exprs, select_with_pushdown_barrier
from tallydesk.operators.components import connected_components
from tallydesk.operators.intervals import (
    compute_interval_coverage,
    with_session_id,
    with_time_bucket,
)
from tallydesk.operators.joins import (
    join_key_summary,
    null_safe_join,
    join_dimension,
    union_all,
)
from tallydesk.operators.replay import drop_deletes
from tallydesk.sources.workspace import materialize

TENURE_BAND_DAYS = 30
MAX_TENURE_BAND = 12

# Each HyperLogLog sketch has 2^14 registers: at most 16 kB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_VALID_WORK_SECONDS_SQL = "IF(work_seconds >= 0, work_seconds, NULL)"


def build_agent_scorecard(interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute volume, mean minutes to resolution, mean rating and volume rank per agent and month.

    Ranks are computed over each month's distinct volumes, which are few, and then joined back.
    Ranking the agents directly would sort a whole month in one task.
    """
    measures = {
        "interactions": "count(*)",
        "calls": "count_if(is_call)",
        "avg_work_minutes": f"avg({_VALID_WORK_SECONDS_SQL}) / 60",
        "avg_rating": "avg(rating)",
    }
    attributed_df = interactions.filter("agent_id IS NOT NULL")
    scorecards_df = materialize(
        attributed_df.groupBy("agent_id", "month").agg(*aliased_exprs(**measures))
    )
    rank_sql = (
        "1 + sum(count) OVER (PARTITION BY month ORDER BY interactions DESC) - count"
    )
    volume_ranks_df = (
        scorecards_df.groupBy("month", "interactions")
        .count()
        .withColumn("volume_rank", F.expr(rank_sql))
    )
    agent_names_df = agents.groupBy("agent_id").agg(
        *aliased_exprs(full_name="min(full_name)")
    )
    ranked_df = null_safe_join(
        scorecards_df, volume_ranks_df, ["month", "interactions"], "left"
    )
    return join_dimension(ranked_df, agent_names_df, ["agent_id"]).selectExpr(
        "agent_id", "month", "full_name", *measures, "volume_rank"
    )


def with_tenure_band(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``tenure_band``: full 30-day periods from hire date to ``start_date``, capped at 12.

    Uses the agent's earliest hire date. The band is null if it is unknown or after ``start_date``.
    """
    hire_dates_df = agents.groupBy("agent_id").agg(
        *aliased_exprs(hired="min(hire_date)")
    )
    band_sql = (
        f"least(datediff(start_date, hired) DIV {TENURE_BAND_DAYS}, {MAX_TENURE_BAND})"
    )
    return (
        join_dimension(df, hire_dates_df, ["agent_id"])
        .withColumn(
            "tenure_band", F.expr(f"IF(start_date >= hired, int({band_sql}), NULL)")
        )
        .drop("hired")
    )


def tenure_ramp_up(interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute volume, mean minutes to resolution and mean rating per agent tenure band."""
    daily_totals_df = interactions.groupBy("agent_id", "start_date").agg(
        *aliased_exprs(
            size="count(*)",
            worked=f"count({_VALID_WORK_SECONDS_SQL})",
            seconds=f"sum({_VALID_WORK_SECONDS_SQL})",
            rated="count(rating)",
            points="sum(rating)",
        )
    )
    measures = aliased_exprs(
        interactions="sum(size)",
        agents="count(DISTINCT agent_id)",
        avg_work_minutes="try_divide(sum(seconds), 60 * sum(worked))",
        avg_rating="try_divide(sum(points), sum(rated))",
    )
    return (
        with_tenure_band(daily_totals_df, agents).groupBy("tenure_band").agg(*measures)
    )


def daily_busy_time(interactions: DataFrame) -> DataFrame:
    """Sum start-to-resolution seconds per agent and day, in total and with overlaps merged."""
    keys = ["agent_id", "start_date"]
    interval_cols = ["interaction_start", "agent_resolution_timestamp"]
    intervals_df = select_with_pushdown_barrier(
        interactions.filter("agent_id IS NOT NULL"),
        *keys,
        *interval_cols,
        "work_seconds",
    )
    coverage_df = compute_interval_coverage(
        intervals_df.filter("work_seconds > 0"), keys, *interval_cols
    )
    return coverage_df.withColumnsRenamed(
        {
            "start_date": "work_date",
            "spans": "interactions",
            "covered_seconds": "busy_seconds",
        }
    )


def find_duplicate_interactions(
    interactions: DataFrame, gap_seconds: int = 60
) -> DataFrame:
    """Find sessions with multiple interaction ids for the same agent, center and category.

    Consecutive start times at most ``gap_seconds`` apart belong to one session. ``keep_id`` is the
    id with the earliest start; the rest are candidates for deletion.
    """
    keys = ["agent_id", "contact_center_id", "category_id"]
    projected_df = interactions.select(*keys, "interaction_id", "interaction_start")
    bucketed_df = with_time_bucket(
        materialize(projected_df).dropna(), "interaction_start", gap_seconds
    )
    bucket_stats_df = bucketed_df.groupBy(*keys, "slot").agg(
        *aliased_exprs(
            earliest="min(interaction_start)",
            latest="max(interaction_start)",
            _rows="count(*)",
        )
    )
    session_size = F.expr(f"sum(_rows) OVER (PARTITION BY {', '.join(keys)}, chain)")
    session_buckets_df = (
        with_session_id(bucket_stats_df, keys, "earliest", "latest", gap_seconds)
        .withColumn("burst_size", session_size)
        .filter("burst_size > 1")
        .select(*keys, "slot", "chain", "_rows")
    )
    return (
        join_key_summary(bucketed_df, session_buckets_df, [*keys, "slot"])
        .groupBy(*keys, "chain")
        .agg(
            *aliased_exprs(
                first_start="min(interaction_start)",
                last_start="max(interaction_start)",
                distinct_ids="count(DISTINCT interaction_id)",
                keep_id="min(struct(interaction_start, interaction_id)).interaction_id",
            )
        )
        .filter("distinct_ids > 1")
        .drop("chain")
    )


def off_assignment_handling(interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Count interactions per center whose agent is unknown or has another center or category."""
    join_keys_by_flag = {
        "is_known": ["agent_id"],
        "at_home": ["agent_id", "contact_center_id"],
        "in_specialty": ["agent_id", "category_id"],
    }
    assignments_df = materialize(
        agents.select("agent_id", "contact_center_id", "category_id")
    )
    counts_df = interactions.groupBy(*assignments_df.columns).count()
    for flag, join_keys in join_keys_by_flag.items():
        counts_df = join_dimension(
            counts_df,
            assignments_df.selectExpr(*join_keys, f"true AS {flag}").distinct(),
            join_keys,
        )
    return counts_df.groupBy("contact_center_id").agg(
        *aliased_exprs(
            interactions="sum(count)",
            unknown_agent="sum(IF(is_known, 0, count))",
            other_center="sum(IF(is_known AND at_home IS NULL, count, 0))",
            other_category="sum(IF(is_known AND in_specialty IS NULL, count, 0))",
        )
    )


def build_activity_sketches(interactions: DataFrame) -> DataFrame:
    """Count rows and build a bounded, mergeable HLL sketch of agent ids per center and month."""
    return (
        interactions.filter("agent_id IS NOT NULL")
        .groupBy("contact_center_id", "month")
        .agg(
            *aliased_exprs(
                interactions="count(*)",
                sketch=f"hll_sketch_agg(agent_id, {_HLL_LG_CONFIG_K})",
            )
        )
    )


def active_agents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct agent counts per center and month, per center, per month and overall."""
    level_sql = "array('center_month', 'center', 'month', 'total')[int(grouping_id())]"
    estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch))"
    return (
        sketches.cube("contact_center_id", "month")
        .agg(
            *aliased_exprs(
                level=level_sql,
                interactions="sum(interactions)",
                active_agents=estimate_sql,
            )
        )
        .filter("interactions > 0")
        .select("level", "contact_center_id", "month", "interactions", "active_agents")
    )


def staffing_pools(agent_history: DataFrame) -> DataFrame:
    """Assign each agent to a pool: a connected component of past and current center assignments.

    Each agent only adds edges from their centers to their smallest center id, so connected
    components runs on the graph of centers, regardless of the number of agents.
    """
    assignments_df = drop_deletes(agent_history).selectExpr(
        "agent_id", "contact_center_id AS node"
    )
    edges_df = assignments_df.dropna()
    min_centers_df = materialize(
        edges_df.groupBy("agent_id").agg(*aliased_exprs(home="min(node)"))
    )
    components_df = connected_components(
        null_safe_join(edges_df, min_centers_df, ["agent_id"], "left").select(
            "node", "home"
        )
    )

    def with_pool_id(df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(df, components_df, ["node"], "left")
        return joined_df.withColumn("pool_id", F.coalesce("root", "node"))

    agent_nodes_df = min_centers_df.withColumnRenamed("home", "node")
    pool_sizes_df = (
        with_pool_id(union_all([agent_nodes_df, edges_df.select("node").distinct()]))
        .groupBy("pool_id")
        .agg(
            *aliased_exprs(
                pool_agents="count(agent_id)", pool_centers="count_if(agent_id IS NULL)"
            )
        )
    )
    return null_safe_join(
        with_pool_id(agent_nodes_df).select("agent_id", "pool_id"),
        pool_sizes_df,
        ["pool_id"],
        "left",
    )
