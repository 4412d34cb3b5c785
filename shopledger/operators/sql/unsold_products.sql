-- Catalog products that appear on no order line. (DuckDB, over the tables registered as views under their names)
SELECT p.product_id, p.name, p.price, p.stock FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
