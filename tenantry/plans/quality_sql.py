"""Reference SQL (DuckDB dialect) for the integrity and profiling jobs."""

from tenantry import model

CHECK_UNIQUE = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in [(t, "id") for t in model.SHOP_TABLES] + model.UNIQUE_COLUMNS
    ]
)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    [
        f"SELECT DISTINCT ON (c.id) '{child}.{col}' AS constraint_name, c.id AS child_id, CAST(c.{col} AS BIGINT) AS value "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
        for child, col, parent in model.FOREIGN_KEYS
    ]
)

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
        for t, c in model.REQUIRED_AFTER_MIGRATION
    ]
)

CHECK_ENUM_DOMAIN = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
        for t, c, values in model.ENUM_COLUMNS
    ]
)

CHECK_RESTRICT_DELETE = """
SELECT p.id, 'articles' AS child_table, count(*) AS children
FROM products p JOIN articles a ON a.productid = p.id
WHERE p.currentlyactive = false
GROUP BY p.id
"""

CHECK_ORDER_TOTALS = """
WITH o AS (SELECT DISTINCT id, total FROM shop_orders),
     l AS (SELECT DISTINCT id, orderid, price FROM order_positions),
     t AS (SELECT orderid, sum(price) AS line_total FROM l GROUP BY 1)
SELECT o.id, o.total, t.line_total FROM o LEFT JOIN t ON t.orderid = o.id
WHERE o.total IS DISTINCT FROM t.line_total
"""

CHECK_ARTICLE_PRICES = """
SELECT id, 'half_set' AS rule FROM articles WHERE (reducedprice IS NULL) <> (discountinpercent IS NULL)
UNION ALL
SELECT id, 'discount_range' FROM articles WHERE discountinpercent IS NOT NULL AND (discountinpercent < 1 OR discountinpercent > 40)
UNION ALL
SELECT id, 'reduced_mismatch' FROM articles
WHERE reducedprice IS NOT NULL AND discountinpercent IS NOT NULL AND originalprice IS NOT NULL
  AND reducedprice <> round(CAST(originalprice AS DECIMAL(38,6)) * (100 - discountinpercent) / 100, 2)
"""

SIZE_RANGE_LOOKUP = """
WITH p AS (
  SELECT g.gender, s.system, v.value
  FROM (VALUES ('male'), ('female'), ('unisex')) g(gender),
       (VALUES ('us'), ('uk'), ('eu')) s(system),
       range(0, 61) v(value))
SELECT p.gender, p.system, CAST(p.value AS INTEGER) AS value, z.id AS size_id, z.size
FROM p JOIN sizes z ON z.gender = p.gender
 AND (CASE p.system WHEN 'us' THEN z.size_us.lo WHEN 'uk' THEN z.size_uk.lo ELSE z.size_eu.lo END) <= p.value
 AND p.value < (CASE p.system WHEN 'us' THEN z.size_us.hi WHEN 'uk' THEN z.size_uk.hi ELSE z.size_eu.hi END)
"""

DUPLICATE_EMAILS = """
WITH e AS (SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM shoppers)
SELECT email, count(DISTINCT id) AS shoppers, min(id) AS min_id
FROM e WHERE email IS NOT NULL AND email <> ''
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""



def _integrity_audit() -> str:
    parts = []
    for t, c in [(t, "id") for t in model.SHOP_TABLES] + model.UNIQUE_COLUMNS:
        parts.append(
            f"SELECT 'unique' AS check_name, '{t}' AS table_name, '{c}' AS column_name, count(*) AS violations "
            f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        )
    for child, col, parent in model.FOREIGN_KEYS:
        parts.append(
            f"SELECT 'foreign_key', '{child}', '{col}', count(*) FROM (SELECT DISTINCT * FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL))"
        )
    for t, c in model.REQUIRED_AFTER_MIGRATION:
        if c != "id":
            parts.append(f"SELECT 'not_null', '{t}', '{c}', count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NULL")
    for t, c, values in model.ENUM_COLUMNS:
        listed = ", ".join(repr(v) for v in values)
        parts.append(f"SELECT 'enum', '{t}', '{c}', count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})")
    parts.append("SELECT 'order_total', 'shop_orders', 'total', count(*) FROM (" + CHECK_ORDER_TOTALS + ")")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


INTEGRITY_AUDIT = _integrity_audit()
