-- customer_constraint_violations: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
)
SELECT id, 'not_null' AS violation, 'customer_id' AS column_name, CAST(NULL AS INTEGER) AS length FROM customer_clean WHERE customer_id IS NULL
UNION ALL SELECT id, 'too_long', 'customer_id', CAST(length(customer_id) AS INTEGER) FROM customer_clean WHERE length(customer_id) > 100
UNION ALL SELECT id, 'too_long', 'first_name', CAST(length(first_name) AS INTEGER) FROM customer_clean WHERE length(first_name) > 160
UNION ALL SELECT id, 'too_long', 'last_name', CAST(length(last_name) AS INTEGER) FROM customer_clean WHERE length(last_name) > 160
UNION ALL SELECT id, 'too_long', 'email_address', CAST(length(email_address) AS INTEGER) FROM customer_clean WHERE length(email_address) > 200
UNION ALL SELECT id, 'too_long', 'phone_number', CAST(length(phone_number) AS INTEGER) FROM customer_clean WHERE length(phone_number) > 40
UNION ALL SELECT id, 'too_long', 'address', CAST(length(address) AS INTEGER) FROM customer_clean WHERE length(address) > 400
UNION ALL SELECT id, 'too_long', 'account_status', CAST(length(account_status) AS INTEGER) FROM customer_clean WHERE length(account_status) > 20
UNION ALL SELECT id, 'too_long', 'country', CAST(length(country) AS INTEGER) FROM customer_clean WHERE length(country) > 100
UNION ALL SELECT id, 'too_long', 'source_system', CAST(length(source_system) AS INTEGER) FROM customer_clean WHERE length(source_system) > 50
UNION ALL SELECT id, 'repeated_id', 'id', CAST(NULL AS INTEGER) FROM customer_clean GROUP BY id HAVING count(*) > 1
