-- sales_constraint_violations: DuckDB statement of the query's result over the landed tables.
WITH sales_clean AS (
  SELECT id, nullif(regexp_replace(trim(transaction_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(product_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS product_id, nullif(regexp_replace(trim(transaction_date), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_date, nullif(regexp_replace(trim(quantity), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS quantity, nullif(regexp_replace(trim(total_amount), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS total_amount, nullif(regexp_replace(trim(currency), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS currency, nullif(regexp_replace(trim(payment_method), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS payment_method, created_date, updated_date FROM stg_sales
)
SELECT id, 'not_null' AS violation, 'transaction_id' AS column_name, CAST(NULL AS INTEGER) AS length FROM sales_clean WHERE transaction_id IS NULL
UNION ALL SELECT id, 'too_long', 'transaction_id', CAST(length(transaction_id) AS INTEGER) FROM sales_clean WHERE length(transaction_id) > 100
UNION ALL SELECT id, 'too_long', 'customer_id', CAST(length(customer_id) AS INTEGER) FROM sales_clean WHERE length(customer_id) > 100
UNION ALL SELECT id, 'too_long', 'product_id', CAST(length(product_id) AS INTEGER) FROM sales_clean WHERE length(product_id) > 100
UNION ALL SELECT id, 'too_long', 'currency', CAST(length(currency) AS INTEGER) FROM sales_clean WHERE length(currency) > 20
UNION ALL SELECT id, 'too_long', 'payment_method', CAST(length(payment_method) AS INTEGER) FROM sales_clean WHERE length(payment_method) > 40
UNION ALL SELECT id, 'repeated_id', 'id', CAST(NULL AS INTEGER) FROM sales_clean GROUP BY id HAVING count(*) > 1
