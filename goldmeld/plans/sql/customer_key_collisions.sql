-- customer_key_collisions: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
)
SELECT customer_id, count(*) AS n_records, count(DISTINCT (first_name, last_name)) AS n_names, count(DISTINCT (source_system,)) AS n_sources, count(DISTINCT (first_name, last_name)) > 1 AS conflicting FROM customer_clean WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
