"""Reference SQL (DuckDB dialect) for the deterministic migration steps."""

ASSIGN_MODULO = """
WITH r AS (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM products WHERE tenant_id IS NULL)
SELECT p.id, CAST(coalesce(p.tenant_id, (r.rn - 1) % 3 + 1) AS INTEGER) AS tenant_id
FROM products p LEFT JOIN r ON r.id = p.id
"""

INHERIT_ARTICLE_TENANT = """
SELECT a.id, coalesce(a.tenant_id, p.tenant_id) AS tenant_id
FROM articles a LEFT JOIN products p ON a.productid = p.id
"""

ASSIGN_ROUND_ROBIN = """
WITH t AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM tenants),
     r AS (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM shoppers WHERE tenant_id IS NULL)
SELECT s.id, coalesce(s.tenant_id, t.id) AS tenant_id
FROM shoppers s LEFT JOIN r ON r.id = s.id LEFT JOIN t ON t.pos = (r.rn - 1) % t.n
"""

ORDER_TENANT_CONFLICTS = """
WITH o AS (SELECT DISTINCT id, customerid FROM shop_orders WHERE tenant_id IS NULL)
SELECT o.id AS order_id, o.customerid, count(DISTINCT a.tenant_id) AS tenant_count,
       min(a.tenant_id) AS primary_tenant_id
FROM o JOIN order_positions l ON l.orderid = o.id JOIN articles a ON l.articleid = a.id
GROUP BY 1, 2
"""

REASSIGN_CUSTOMERS = """
WITH c AS (""" + ORDER_TENANT_CONFLICTS + """),
     m AS (SELECT customerid, min(primary_tenant_id) AS t FROM c WHERE tenant_count > 1 GROUP BY 1)
SELECT s.id, CASE WHEN m.customerid IS NOT NULL THEN m.t ELSE s.tenant_id END AS tenant_id,
       (CASE WHEN m.customerid IS NOT NULL THEN m.t ELSE s.tenant_id END) IS DISTINCT FROM s.tenant_id AS changed
FROM shoppers s LEFT JOIN m ON m.customerid = s.id
"""

INHERIT_ORDER_TENANT = """
SELECT o.id, coalesce(o.tenant_id, s.tenant_id) AS tenant_id
FROM shop_orders o LEFT JOIN shoppers s ON o.customerid = s.id
"""

MIGRATE_TO_MULTI_TENANT = """
WITH pr AS (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM products WHERE tenant_id IS NULL),
     p2 AS (SELECT p.id, coalesce(p.tenant_id, CAST((pr.rn - 1) % 3 + 1 AS INTEGER)) AS tenant_id
            FROM products p LEFT JOIN pr ON pr.id = p.id),
     a3 AS (SELECT a.id, coalesce(a.tenant_id, p2.tenant_id) AS tenant_id FROM articles a LEFT JOIN p2 ON a.productid = p2.id),
     t AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM tenants),
     sr AS (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM shoppers WHERE tenant_id IS NULL),
     s4 AS (SELECT s.id, coalesce(s.tenant_id, t.id) AS tenant_id
            FROM shoppers s LEFT JOIN sr ON sr.id = s.id LEFT JOIN t ON t.pos = (sr.rn - 1) % t.n),
     uo AS (SELECT DISTINCT id, customerid FROM shop_orders WHERE tenant_id IS NULL),
     c AS (SELECT uo.id, uo.customerid, count(DISTINCT a3.tenant_id) AS k, min(a3.tenant_id) AS lo
           FROM uo JOIN order_positions l ON l.orderid = uo.id JOIN a3 ON l.articleid = a3.id GROUP BY 1, 2),
     m AS (SELECT customerid, min(lo) AS t FROM c WHERE k > 1 GROUP BY 1),
     s5 AS (SELECT s4.id, CASE WHEN m.customerid IS NOT NULL THEN m.t ELSE s4.tenant_id END AS tenant_id
            FROM s4 LEFT JOIN m ON m.customerid = s4.id),
     o6 AS (SELECT coalesce(o.tenant_id, s5.tenant_id) AS tenant_id FROM shop_orders o LEFT JOIN s5 ON o.customerid = s5.id)
SELECT 'products' AS table_name, tenant_id, count(*) AS rows FROM p2 GROUP BY 2
UNION ALL SELECT 'articles', tenant_id, count(*) FROM a3 GROUP BY 2
UNION ALL SELECT 'shoppers', tenant_id, count(*) FROM s5 GROUP BY 2
UNION ALL SELECT 'shop_orders', tenant_id, count(*) FROM o6 GROUP BY 2
"""

TENANT_LAYOUT = """
SELECT 'brands' AS table_name, tenant_id, count(*) AS rows FROM brands GROUP BY 2
UNION ALL SELECT 'products', tenant_id, count(*) FROM products GROUP BY 2
UNION ALL SELECT 'articles', tenant_id, count(*) FROM articles GROUP BY 2
UNION ALL SELECT 'shoppers', tenant_id, count(*) FROM shoppers GROUP BY 2
UNION ALL SELECT 'shop_orders', tenant_id, count(*) FROM shop_orders GROUP BY 2
"""
