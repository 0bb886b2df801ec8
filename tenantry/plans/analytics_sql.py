"""Reference SQL (DuckDB dialect) for the stock ledger and cohort reports."""

STOCK_COUNT_AUDIT = """
WITH c AS (SELECT articleid, sum("count") AS n FROM stock GROUP BY 1),
b AS (SELECT articleid, sum(quantity) AS n FROM (SELECT DISTINCT id, articleid, quantity FROM stock_movements) GROUP BY 1),
a AS (SELECT articleid FROM c UNION SELECT articleid FROM b)
SELECT a.articleid, coalesce(c.n, 0)::BIGINT AS counted, coalesce(b.n, 0)::BIGINT AS booked, (coalesce(c.n, 0) - coalesce(b.n, 0))::BIGINT AS difference
FROM a LEFT JOIN c USING (articleid) LEFT JOIN b USING (articleid)
WHERE a.articleid IS NOT NULL AND coalesce(c.n, 0) <> coalesce(b.n, 0)
"""

STOCKOUT_PERIODS = """
WITH s AS (
  SELECT articleid, moved, sum(quantity) AS q FROM (SELECT DISTINCT id, articleid, quantity, moved FROM stock_movements)
  WHERE articleid IS NOT NULL AND quantity IS NOT NULL AND moved IS NOT NULL GROUP BY 1, 2),
h AS (SELECT articleid, moved, sum(q) OVER (PARTITION BY articleid ORDER BY moved) <= 0 AS empty FROM s),
g AS (SELECT *, count(*) FILTER (NOT empty) OVER (PARTITION BY articleid ORDER BY moved) AS refills FROM h),
p AS (SELECT articleid, refills, min(moved) AS out_from FROM g WHERE empty GROUP BY 1, 2),
r AS (SELECT articleid, refills - 1 AS refills, moved AS back_at FROM g WHERE NOT empty)
SELECT articleid, out_from, back_at, CAST(floor(epoch_us(back_at - out_from) / 1000000) AS BIGINT) AS out_seconds
FROM p LEFT JOIN r USING (articleid, refills)
"""

COHORT_RETENTION = """
WITH o AS (
  SELECT DISTINCT tenant_id, customerid, CAST(date_trunc('month', ordertimestamp AT TIME ZONE 'UTC') AS DATE) AS m FROM shop_orders
  WHERE tenant_id IS NOT NULL AND customerid IS NOT NULL AND ordertimestamp IS NOT NULL),
f AS (SELECT tenant_id, customerid, min(m) AS cohort FROM o GROUP BY 1, 2),
n AS (SELECT tenant_id, cohort, count(*) AS cohort_size FROM f GROUP BY 1, 2)
SELECT tenant_id, cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, cohort_size, count(*) AS customers
FROM o JOIN f USING (tenant_id, customerid) JOIN n USING (tenant_id, cohort) GROUP BY ALL
"""

STOCK_TURNOVER_BY_TENANT = """
WITH m AS (
  SELECT DISTINCT s.id, s.kind, s.quantity, s.moved AT TIME ZONE 'UTC' AS moved, p.tenant_id
  FROM stock_movements s JOIN articles a ON a.id = s.articleid JOIN products p ON p.id = a.productid
  WHERE s.quantity IS NOT NULL AND s.moved IS NOT NULL AND p.tenant_id IS NOT NULL),
d AS (
  SELECT tenant_id, CAST(unnest(generate_series(min(date_trunc('month', moved)), (SELECT last_day(max(moved)) FROM m), INTERVAL 1 DAY)) AS DATE) AS day
  FROM m GROUP BY 1),
q AS (SELECT tenant_id, CAST(moved AS DATE) AS day, sum(quantity) AS change, -sum(quantity) FILTER (kind = 'sale') AS sold FROM m GROUP BY 1, 2),
h AS (
  SELECT tenant_id, day, coalesce(sold, 0) AS sold, coalesce(sum(change) OVER (PARTITION BY tenant_id ORDER BY day), 0) AS on_hand
  FROM d LEFT JOIN q USING (tenant_id, day)),
t AS (
  SELECT tenant_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(sold) AS BIGINT) AS units_sold, CAST(sum(on_hand) AS DOUBLE) / count(*) AS average_on_hand
  FROM h GROUP BY 1, 2)
SELECT *, CASE WHEN average_on_hand > 0 THEN units_sold / average_on_hand END AS turnover FROM t
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (
  SELECT DISTINCT l.orderid, p.id, p.tenant_id
  FROM order_positions l JOIN articles a ON a.id = l.articleid JOIN products p ON p.id = a.productid
  WHERE l.orderid IS NOT NULL AND p.tenant_id IS NOT NULL),
c AS (SELECT x.id AS productid, y.id AS other_productid, count(*) AS orders_together FROM b x JOIN b y USING (orderid, tenant_id) WHERE x.id <> y.id GROUP BY 1, 2)
SELECT productid, CAST(row_number() OVER w AS INTEGER) AS position, other_productid, orders_together FROM c
WINDOW w AS (PARTITION BY productid ORDER BY orders_together DESC, other_productid) QUALIFY row_number() OVER w <= 5
"""
