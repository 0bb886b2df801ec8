"""Reference SQL (DuckDB dialect) for the sales mart, the storefront catalogue, merged shoppers and stock age."""

SALES_MART = """
SELECT l.id, l.orderid, l.articleid, l.amount, l.price, CAST(o.ordertimestamp AT TIME ZONE 'UTC' AS DATE) AS ordered, o.customerid, o.tenant_id,
  a.productid, p.name AS product, p.category, p.gender, b.name AS brand, c.name AS color, s.size
FROM (SELECT DISTINCT id, orderid, articleid, amount, price FROM order_positions) l
LEFT JOIN (SELECT DISTINCT id, ordertimestamp, customerid, tenant_id FROM shop_orders) o ON o.id = l.orderid
LEFT JOIN articles a ON a.id = l.articleid LEFT JOIN products p ON p.id = a.productid LEFT JOIN brands b ON b.id = p.labelid
LEFT JOIN colors c ON c.id = a.colorid LEFT JOIN sizes s ON s.id = a.sizeid
"""

STOREFRONT_CATALOGUE = """
WITH a AS (
  SELECT *, coalesce(reducedprice, originalprice) AS price FROM articles
  WHERE currentlyactive AND coalesce(reducedprice, originalprice) IS NOT NULL
    AND (SELECT sum("count") FROM stock WHERE articleid = articles.id) > 0),
z AS (SELECT a.productid, s.size, min(s.id) AS place FROM a JOIN sizes s ON s.id = a.sizeid WHERE s.size IS NOT NULL GROUP BY 1, 2)
SELECT p.tenant_id, p.id, p.name, p.category, p.gender, (SELECT name FROM brands b WHERE b.id = p.labelid AND b.tenant_id = p.tenant_id) AS brand,
  count(*) AS articles, min(price) AS price_from, max(price) AS price_to,
  coalesce(list_sort(list(DISTINCT c.name) FILTER (c.name IS NOT NULL)), []) AS colors,
  coalesce((SELECT list(z.size ORDER BY z.place) FROM z WHERE z.productid = p.id), []) AS sizes
FROM products p JOIN a ON a.productid = p.id LEFT JOIN colors c ON c.id = a.colorid
WHERE p.tenant_id IS NOT NULL AND p.currentlyactive GROUP BY ALL
"""

MERGE_DUPLICATE_SHOPPERS = """
WITH k AS (
  SELECT *, min(id) OVER (PARTITION BY tenant_id, CASE WHEN trim(email) <> '' THEN lower(trim(email)) ELSE 'id ' || id END) AS kept FROM shoppers),
m AS (
  SELECT kept, count(*) AS merged, arg_min(firstname, id) FILTER (firstname IS NOT NULL) AS firstname, arg_min(lastname, id) FILTER (lastname IS NOT NULL) AS lastname,
    arg_min(gender, id) FILTER (gender IS NOT NULL) AS gender, arg_min(dateofbirth, id) FILTER (dateofbirth IS NOT NULL) AS dateofbirth,
    arg_min(currentaddressid, id) FILTER (currentaddressid IS NOT NULL) AS currentaddressid
  FROM k GROUP BY 1)
SELECT m.kept AS id, merged, m.firstname, m.lastname, m.gender, s.email, m.dateofbirth, m.currentaddressid, s.tenant_id,
  (SELECT count(DISTINCT a.id) FROM addresses a JOIN k ON k.id = a.customerid WHERE k.kept = m.kept) AS addresses,
  (SELECT count(DISTINCT o.id) FROM shop_orders o JOIN k ON k.id = o.customerid WHERE k.kept = m.kept) AS orders
FROM m JOIN shoppers s ON s.id = m.kept
"""

STOCK_AGE = """
WITH m AS (
  SELECT DISTINCT id, articleid, quantity, moved FROM stock_movements WHERE articleid IS NOT NULL AND quantity IS NOT NULL AND moved IS NOT NULL),
h AS (SELECT articleid, sum(quantity) AS on_hand FROM m GROUP BY 1),
i AS (SELECT articleid, moved AS came_in, sum(quantity) AS came FROM m WHERE quantity > 0 GROUP BY 1, 2),
l AS (SELECT *, coalesce(sum(came) OVER (PARTITION BY articleid ORDER BY came_in DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later FROM i)
SELECT articleid, came_in, CAST(least(came, on_hand - later) AS BIGINT) AS units FROM l JOIN h USING (articleid) WHERE on_hand > later
"""
