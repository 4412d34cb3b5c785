-- Order lines priced below zero. (DuckDB, over the tables registered as views under their names)
WITH neg AS (SELECT DISTINCT 'order_items' AS table_name, 'price_non_negative' AS rule, CAST(order_item_id AS VARCHAR) AS row_key
           FROM order_items WHERE price < 0)
SELECT * FROM neg
