"""The sales-staff management hierarchy, from each staff member's newest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.hierarchy import management_levels, subtree_sizes
from stellate.operators.keys import latest_rows
from stellate.plans.base import Sources


def _current_staff(src: Sources) -> DataFrame:
    staff = src.sales_staff.select("SALES_STAFF_CODE", "EXTRACTED_AT", "MANAGER_CODE")
    return latest_rows(staff, "SALES_STAFF_CODE", ["EXTRACTED_AT"]).select(
        F.col("SALES_STAFF_CODE").alias("node"), F.col("MANAGER_CODE").alias("parent"))


def staff_management_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth below the top and top manager of every staff member; broken chains flagged."""
    levels = management_levels(_current_staff(Sources(spark, source_dir)), "node", "parent")
    return levels.select(F.col("node").alias("SALES_STAFF_CODE"), "level",
                         F.col("top").alias("top_manager"), "broken")


def staff_span_of_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct reports and everyone below, per staff member with an unbroken chain."""
    current = _current_staff(Sources(spark, source_dir))
    sizes = subtree_sizes(management_levels(current, "node", "parent"), current)
    return sizes.select(F.col("node").alias("SALES_STAFF_CODE"), F.col("direct").alias("direct_reports"),
                        F.col("below").alias("all_reports"))


STAFF_MANAGEMENT_LEVELS_SQL = """
WITH RECURSIVE cur AS (
  SELECT SALES_STAFF_CODE AS node, MANAGER_CODE AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT DESC) AS rn FROM sales_staff)
  WHERE rn = 1),
walk AS (
  SELECT node, node AS top, 0 AS level FROM cur WHERE parent IS NULL
  UNION ALL
  SELECT c.node, w.top, w.level + 1 FROM cur c JOIN walk w ON c.parent = w.node WHERE c.node <> c.parent)
SELECT c.node AS SALES_STAFF_CODE, CAST(w.level AS INTEGER) AS level, w.top AS top_manager, w.node IS NULL AS broken
FROM cur c LEFT JOIN walk w ON c.node = w.node
"""

STAFF_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE cur AS (
  SELECT SALES_STAFF_CODE AS node, MANAGER_CODE AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT DESC) AS rn FROM sales_staff)
  WHERE rn = 1),
walk AS (
  SELECT node, parent FROM cur WHERE parent IS NULL
  UNION ALL
  SELECT c.node, c.parent FROM cur c JOIN walk w ON c.parent = w.node WHERE c.node <> c.parent),
anc AS (
  SELECT node AS member, parent AS ancestor FROM walk WHERE parent IS NOT NULL
  UNION ALL
  SELECT a.member, w.parent FROM anc a JOIN walk w ON a.ancestor = w.node WHERE w.parent IS NOT NULL)
SELECT w.node AS SALES_STAFF_CODE,
       (SELECT count(*) FROM walk x WHERE x.parent = w.node) AS direct_reports,
       (SELECT count(*) FROM anc a WHERE a.ancestor = w.node) AS all_reports
FROM walk w
"""
