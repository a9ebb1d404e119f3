-- product_key_conflicts: DuckDB statement of the query's result over the landed tables.
WITH product_clean AS (
  SELECT id, nullif(regexp_replace(trim(product_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS product_id, nullif(regexp_replace(trim(product_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS product_name, nullif(regexp_replace(trim(category), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS category, nullif(regexp_replace(trim(price), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS price, nullif(regexp_replace(trim(currency), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS currency, nullif(regexp_replace(trim(supplier_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS supplier_id, nullif(regexp_replace(trim(stock_level), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS stock_level, nullif(regexp_replace(trim(discontinued), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS discontinued, created_date, updated_date FROM stg_product
),
product_loaded AS (
  SELECT id, product_id, product_name, category, CASE WHEN regexp_full_match(price, '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN CAST(price AS DECIMAL(10,2)) END AS price, currency, supplier_id, CASE WHEN regexp_full_match(stock_level, '-?[0-9]+') THEN TRY_CAST(stock_level AS INTEGER) END AS stock_level, CASE lower(discontinued) WHEN 'true' THEN true WHEN 'false' THEN false END AS discontinued, created_date, updated_date, false AS mdm_complete FROM product_clean WHERE product_id IS NOT NULL AND coalesce(length(product_id), 0) <= 100 AND coalesce(length(supplier_id), 0) <= 100 AND coalesce(length(category), 0) <= 100 AND coalesce(length(product_name), 0) <= 200 AND coalesce(length(currency), 0) <= 20
)
SELECT product_id, count(*) AS n_records, count(DISTINCT price) AS n_prices, count(DISTINCT supplier_id) AS n_suppliers, arg_max(price, id) AS latest_price FROM product_loaded GROUP BY product_id HAVING count(*) >= 2
