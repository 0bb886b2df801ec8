"""Reference SQL (DuckDB dialect) for the change jobs' reported results."""

UPDATE_FROM = """
SELECT o.id, o.customerid,
       CASE WHEN o.shippingaddressid IS NULL THEN s.currentaddressid ELSE o.shippingaddressid END AS shippingaddressid
FROM shop_orders o LEFT JOIN shoppers s ON o.customerid = s.id
"""

ORDER_TOTAL_REPAIR = """
WITH o AS (SELECT DISTINCT id, total FROM shop_orders),
     l AS (SELECT DISTINCT id, orderid, price FROM order_positions),
     t AS (SELECT orderid, sum(price) AS line_total FROM l GROUP BY 1)
SELECT o.id, o.total AS total_before, t.line_total AS total_after
FROM o LEFT JOIN t ON t.orderid = o.id
WHERE o.total IS DISTINCT FROM t.line_total
"""

SCOPE_WRITE_CHECK = """
SELECT a.id, a.customerid IS NOT NULL AND a.customerid IN (SELECT id FROM shoppers WHERE tenant_id = 1) AS accepted
FROM addresses a
"""

SCOPE_UPDATE_DELETE = """
WITH p AS (SELECT id FROM products WHERE tenant_id = 1 AND category = 'Luggage')
SELECT a.id, CASE WHEN a.productid IN (SELECT id FROM p) THEN false ELSE a.currentlyactive END AS currentlyactive,
       coalesce(a.productid IN (SELECT id FROM p), false) AS touched
FROM articles a
"""

TENANT_PURGE = """
WITH sb AS (SELECT id FROM brands WHERE tenant_id = 3),
     sp AS (SELECT id FROM products WHERE tenant_id = 3),
     sc AS (SELECT id FROM shoppers WHERE tenant_id = 3),
     so AS (SELECT DISTINCT id FROM shop_orders WHERE tenant_id = 3),
     sa AS (SELECT id FROM articles WHERE productid IN (SELECT id FROM sp)),
     sd AS (SELECT id FROM addresses WHERE customerid IN (SELECT id FROM sc)),
     x AS (
       SELECT 'brands' AS table_name, id IN (SELECT id FROM sb) AS del, false AS dang FROM brands
       UNION ALL SELECT 'products', id IN (SELECT id FROM sp), coalesce(labelid IN (SELECT id FROM sb), false) FROM products
       UNION ALL SELECT 'articles', coalesce(productid IN (SELECT id FROM sp), false), coalesce(productid IN (SELECT id FROM sp), false) FROM articles
       UNION ALL SELECT 'stock', coalesce(articleid IN (SELECT id FROM sa), false), coalesce(articleid IN (SELECT id FROM sa), false) FROM stock
       UNION ALL SELECT 'shoppers', id IN (SELECT id FROM sc), coalesce(currentaddressid IN (SELECT id FROM sd), false) FROM shoppers
       UNION ALL SELECT 'addresses', coalesce(customerid IN (SELECT id FROM sc), false), false FROM addresses
       UNION ALL SELECT 'shop_orders', coalesce(tenant_id = 3, false),
                 coalesce(customerid IN (SELECT id FROM sc), false) OR coalesce(shippingaddressid IN (SELECT id FROM sd), false) FROM shop_orders
       UNION ALL SELECT 'order_positions', coalesce(orderid IN (SELECT id FROM so), false),
                 coalesce(articleid IN (SELECT id FROM sa), false) FROM order_positions)
SELECT table_name, count(*) FILTER (WHERE del) AS rows_deleted, count(*) FILTER (WHERE NOT del) AS rows_left,
       count(*) FILTER (WHERE NOT del AND dang) AS dangling_left
FROM x GROUP BY 1
"""

TENANT_ORDER_RETENTION = """
WITH o AS (SELECT DISTINCT id FROM shop_orders WHERE tenant_id = 1 AND ordertimestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT 'shop_orders' AS table_name, id FROM o
UNION ALL SELECT DISTINCT 'order_positions', id FROM order_positions WHERE orderid IN (SELECT id FROM o)
"""
