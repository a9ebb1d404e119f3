-- late_sales_report: DuckDB statement of the query's result over the landed tables.
WITH sales_clean AS (
  SELECT id, nullif(regexp_replace(trim(transaction_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(product_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS product_id, nullif(regexp_replace(trim(transaction_date), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_date, nullif(regexp_replace(trim(quantity), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS quantity, nullif(regexp_replace(trim(total_amount), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS total_amount, nullif(regexp_replace(trim(currency), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS currency, nullif(regexp_replace(trim(payment_method), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS payment_method, created_date, updated_date FROM stg_sales
),
sales_loaded AS (
  SELECT id, transaction_id, customer_id, product_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(CAST(CASE WHEN CAST(split_part(transaction_date, '/', 3) AS INTEGER) <= 24 THEN 2000 + CAST(split_part(transaction_date, '/', 3) AS INTEGER) ELSE 1900 + CAST(split_part(transaction_date, '/', 3) AS INTEGER) END AS VARCHAR) || '-' || split_part(transaction_date, '/', 1) || '-' || split_part(transaction_date, '/', 2), '%Y-%m-%d') AS DATE) END AS transaction_date, CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(total_amount, '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN CAST(total_amount AS DECIMAL(10,2)) END AS total_amount, currency, payment_method, created_date, updated_date, false AS mdm_complete FROM sales_clean WHERE transaction_id IS NOT NULL AND coalesce(length(transaction_id), 0) <= 100 AND coalesce(length(customer_id), 0) <= 100 AND coalesce(length(product_id), 0) <= 100 AND coalesce(length(currency), 0) <= 20 AND coalesce(length(payment_method), 0) <= 40
)
SELECT CAST(date_trunc('month', created_date) AS DATE) AS import_month, count(*) AS n_sales, count(*) FILTER (WHERE lag > 7) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_future, CAST(max(lag) AS INTEGER) AS max_lag FROM (SELECT created_date, CAST(created_date AS DATE) - transaction_date AS lag FROM sales_loaded WHERE transaction_date IS NOT NULL) GROUP BY 1
