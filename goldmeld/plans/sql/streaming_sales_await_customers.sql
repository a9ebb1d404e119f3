-- streaming_sales_await_customers: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
),
customer_loaded AS (
  SELECT id, customer_id, first_name, last_name, email_address, phone_number, address, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(CAST(CASE WHEN CAST(split_part(date_of_birth, '/', 3) AS INTEGER) <= 24 THEN 2000 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) ELSE 1900 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) END AS VARCHAR) || '-' || split_part(date_of_birth, '/', 1) || '-' || split_part(date_of_birth, '/', 2), '%Y-%m-%d') AS DATE) END AS date_of_birth, account_status, country, source_system, created_date, updated_date, false AS mdm_complete FROM customer_clean WHERE customer_id IS NOT NULL AND coalesce(length(customer_id), 0) <= 100 AND coalesce(length(first_name), 0) <= 160 AND coalesce(length(last_name), 0) <= 160 AND coalesce(length(email_address), 0) <= 200 AND coalesce(length(phone_number), 0) <= 40 AND coalesce(length(address), 0) <= 400 AND coalesce(length(account_status), 0) <= 20 AND coalesce(length(country), 0) <= 100 AND coalesce(length(source_system), 0) <= 50
),
sales_clean AS (
  SELECT id, nullif(regexp_replace(trim(transaction_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(product_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS product_id, nullif(regexp_replace(trim(transaction_date), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS transaction_date, nullif(regexp_replace(trim(quantity), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS quantity, nullif(regexp_replace(trim(total_amount), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS total_amount, nullif(regexp_replace(trim(currency), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS currency, nullif(regexp_replace(trim(payment_method), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS payment_method, created_date, updated_date FROM stg_sales
),
sales_loaded AS (
  SELECT id, transaction_id, customer_id, product_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(CAST(CASE WHEN CAST(split_part(transaction_date, '/', 3) AS INTEGER) <= 24 THEN 2000 + CAST(split_part(transaction_date, '/', 3) AS INTEGER) ELSE 1900 + CAST(split_part(transaction_date, '/', 3) AS INTEGER) END AS VARCHAR) || '-' || split_part(transaction_date, '/', 1) || '-' || split_part(transaction_date, '/', 2), '%Y-%m-%d') AS DATE) END AS transaction_date, CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(total_amount, '-?[0-9]{1,8}(\.[0-9]{1,2})?') THEN CAST(total_amount AS DECIMAL(10,2)) END AS total_amount, currency, payment_method, created_date, updated_date, false AS mdm_complete FROM sales_clean WHERE transaction_id IS NOT NULL AND coalesce(length(transaction_id), 0) <= 100 AND coalesce(length(customer_id), 0) <= 100 AND coalesce(length(product_id), 0) <= 100 AND coalesce(length(currency), 0) <= 20 AND coalesce(length(payment_method), 0) <= 40
),
first_records AS (
  SELECT customer_id, id AS record_id, created_date AS recorded FROM customer_loaded
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_date, id) = 1
)
SELECT s.id, s.customer_id, r.record_id, greatest(s.created_date, r.recorded) AS linked_at,
  CAST(greatest(date_diff('day', CAST(s.created_date AS DATE), CAST(r.recorded AS DATE)), 0) AS INTEGER) AS waited_days
FROM sales_loaded s JOIN first_records r USING (customer_id)
