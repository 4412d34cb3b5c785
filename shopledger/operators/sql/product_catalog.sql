-- Products with an existing category, with category name, price and stock. (DuckDB, over the tables registered as views under their names)
SELECT p.product_id, p.name AS product_name, c.name AS category_name, p.price, p.stock
FROM products p JOIN categories c ON p.category_id = c.category_id
