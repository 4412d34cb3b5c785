-- The 100 pairs of products found together in most orders. (DuckDB, over the tables registered as views under their names)
WITH b AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders) AND i.product_id IN (SELECT product_id FROM products)),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (ORDER BY n DESC, a, b) AS rank FROM pairs)
SELECT CAST(rank AS INTEGER) AS rank, a AS product_a_id, pa.name AS product_a_name,
       b AS product_b_id, pb.name AS product_b_name, n AS order_count
FROM top JOIN products pa ON pa.product_id = a JOIN products pb ON pb.product_id = b WHERE rank <= 100
