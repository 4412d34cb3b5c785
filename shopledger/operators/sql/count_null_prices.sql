-- Distinct order lines without a price. (DuckDB, over the tables registered as views under their names)
SELECT CAST(COUNT(DISTINCT order_item_id) AS BIGINT) AS null_prices FROM order_items WHERE price IS NULL
