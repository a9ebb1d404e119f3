-- customer_staging_load: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
),
customer_loaded AS (
  SELECT id, customer_id, first_name, last_name, email_address, phone_number, address, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(CAST(CASE WHEN CAST(split_part(date_of_birth, '/', 3) AS INTEGER) <= 24 THEN 2000 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) ELSE 1900 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) END AS VARCHAR) || '-' || split_part(date_of_birth, '/', 1) || '-' || split_part(date_of_birth, '/', 2), '%Y-%m-%d') AS DATE) END AS date_of_birth, account_status, country, source_system, created_date, updated_date, false AS mdm_complete FROM customer_clean WHERE customer_id IS NOT NULL AND coalesce(length(customer_id), 0) <= 100 AND coalesce(length(first_name), 0) <= 160 AND coalesce(length(last_name), 0) <= 160 AND coalesce(length(email_address), 0) <= 200 AND coalesce(length(phone_number), 0) <= 40 AND coalesce(length(address), 0) <= 400 AND coalesce(length(account_status), 0) <= 20 AND coalesce(length(country), 0) <= 100 AND coalesce(length(source_system), 0) <= 50
)
SELECT * FROM customer_loaded
