"""Queries over campaign touches: campaign attributes, engagement totals, conversions and rankings.

Touches re-sent with the same ``touch_id`` count once in performance views.
The always-on campaign holds about a ninth of all touches; its group is
combined map-side, so no task receives all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.operators import business, metrics
from tabletriage.plans.catalog import read_table

TABLE = "campaign_touches"


def touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def unique_touches(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Touches with re-sent copies removed, carrying ``columns`` (default: all)."""
    return business.dedupe_by_key(touches(spark, tables_dir), ["touch_id"], columns)


def unique_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of campaign, source, medium and channel, null counted as one."""
    return metrics.unique_values(touches(spark, tables_dir), ["campaign", "source", "medium", "channel"])


UNIQUE_CAMPAIGNS_SQL = """
SELECT 'campaign' AS column_name, count(*) AS distinct_values FROM (SELECT DISTINCT campaign FROM campaign_touches)
UNION ALL SELECT 'source', count(*) FROM (SELECT DISTINCT source FROM campaign_touches)
UNION ALL SELECT 'medium', count(*) FROM (SELECT DISTINCT medium FROM campaign_touches)
UNION ALL SELECT 'channel', count(*) FROM (SELECT DISTINCT channel FROM campaign_touches)
"""


def conversion_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of impressions, clicks, views and conversions over all rows as stored."""
    return metrics.conversion_totals(touches(spark, tables_dir),
                                     cols=["impressions", "clicks", "views", "conversions"])


CONVERSION_TOTALS_SQL = """
SELECT 'impressions' AS column_name, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total FROM campaign_touches
UNION ALL SELECT 'clicks', CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM campaign_touches
UNION ALL SELECT 'views', CAST(coalesce(sum(views), 0) AS BIGINT) FROM campaign_touches
UNION ALL SELECT 'conversions', CAST(coalesce(sum(conversions), 0) AS BIGINT) FROM campaign_touches
"""


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: conversions, clicks and conversions / clicks, each touch counted once."""
    out = business.campaign_performance(unique_touches(spark, tables_dir, ["campaign", "conversions", "clicks"]))
    return out.select("campaign", "conversions", "clicks", "conversion_rate")


CONVERSION_RATES_SQL = """
WITH t AS (SELECT DISTINCT * FROM campaign_touches WHERE campaign IS NOT NULL),
g AS (SELECT campaign, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks FROM t GROUP BY campaign)
SELECT campaign, conversions, clicks,
       CASE WHEN clicks = 0 THEN NULL ELSE conversions / clicks END AS conversion_rate FROM g
"""


def top_campaigns(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` campaigns with the most conversions, each touch counted once."""
    perf = business.campaign_performance(unique_touches(spark, tables_dir, ["campaign", "conversions", "clicks"]))
    return business.rank_top(perf, "conversions", "campaign", k).select("rank", "campaign", "conversions",
                                                                         "touches")


TOP_CAMPAIGNS_SQL = """
WITH t AS (SELECT DISTINCT * FROM campaign_touches WHERE campaign IS NOT NULL),
g AS (SELECT campaign, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions, count(*) AS touches
      FROM t GROUP BY campaign)
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, campaign) AS INTEGER) AS rank, campaign, conversions,
       touches FROM g QUALIFY rank <= 5
"""


def first_touch_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: conversions it booked, and those of all leads that it reached first.

    Touches without a lead count for their own campaign. They are summed by campaign at once, so
    that they never meet under one empty lead.
    """
    rows = unique_touches(spark, tables_dir, ["touch_id", "campaign", "lead_id", "touched_at", "conversions"]).where(
        "campaign is not null")
    has_lead = F.coalesce("lead_id", F.lit("")) != ""
    booked = rows.groupBy("campaign").agg(
        F.sum("conversions").alias("booked"), F.sum(F.when(~has_lead, F.col("conversions"))).alias("credited"),
        F.lit(0).cast("long").alias("leads"))
    leads = rows.where(has_lead).groupBy("lead_id").agg(
        F.min_by("campaign", F.struct("touched_at", "touch_id")).alias("campaign"), F.sum("conversions").alias("credited"))
    started = leads.groupBy("campaign").agg(
        F.lit(0).cast("long").alias("booked"), F.sum("credited").alias("credited"), F.count("*").alias("leads"))
    totals = {"booked": "booked_conversions", "credited": "first_touch_conversions", "leads": "leads_started"}
    return booked.unionByName(started).groupBy("campaign").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in totals.items()])


FIRST_TOUCH_CONVERSIONS_SQL = """
WITH t AS (SELECT DISTINCT touch_id, campaign, nullif(lead_id, '') AS lead_id, touched_at, conversions
           FROM campaign_touches WHERE campaign IS NOT NULL),
credited AS (SELECT *, CASE WHEN lead_id IS NULL THEN campaign ELSE first_value(campaign) OVER (
                 PARTITION BY lead_id ORDER BY touched_at, touch_id) END AS first_campaign FROM t)
SELECT c.campaign,
       (SELECT coalesce(sum(conversions), 0) FROM t WHERE t.campaign = c.campaign)::BIGINT AS booked_conversions,
       (SELECT coalesce(sum(conversions), 0) FROM credited WHERE first_campaign = c.campaign)::BIGINT AS first_touch_conversions,
       (SELECT count(DISTINCT lead_id) FROM credited WHERE first_campaign = c.campaign) AS leads_started
FROM (SELECT DISTINCT campaign FROM t) c
"""
