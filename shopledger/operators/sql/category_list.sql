-- All categories with their names. (DuckDB, over the tables registered as views under their names)
SELECT category_id, name FROM categories
