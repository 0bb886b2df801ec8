"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from tenantry.plans.reports_sql import UTC_DAY

TENANT_REVENUE_STREAM = """
WITH o AS (SELECT DISTINCT id, tenant_id, ordertimestamp, total FROM shop_orders
           WHERE ordertimestamp IS NOT NULL AND tenant_id IS NOT NULL)
SELECT tenant_id, {day} AS day, count(*) AS orders, sum(total) AS revenue
FROM o GROUP BY 1, 2
""".format(day=UTC_DAY.format(c="ordertimestamp"))

ORDER_LINES_STREAM_DEDUP = "SELECT DISTINCT * FROM order_positions"

ORDERS_UPSERT_MERGE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, created DESC NULLS LAST) AS rn
  FROM shop_orders)
WHERE rn = 1
"""

STOCK_LEVEL_STREAM = """
SELECT articleid, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS on_hand, max(moved) AS last_moved
FROM (SELECT DISTINCT id, articleid, quantity, moved FROM stock_movements) WHERE articleid IS NOT NULL GROUP BY 1
"""
