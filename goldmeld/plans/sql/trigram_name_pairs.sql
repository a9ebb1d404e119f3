-- trigram_name_pairs: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
)
SELECT v1, v2, shared, "union", shared / "union" AS similarity FROM (SELECT a.v AS v1, b.v AS v2, len(list_intersect(a.t, b.t)) AS shared, len(list_distinct(a.t || b.t)) AS "union" FROM (SELECT v, list_distinct(flatten([[substring('  ' || w || ' ', i, 3) for i in range(1, length(w) + 2)] for w in regexp_extract_all(lower(v), '[\p{L}\p{N}]+')])) AS t FROM (SELECT DISTINCT first_name AS v FROM customer_clean WHERE first_name IS NOT NULL)) a JOIN (SELECT v, list_distinct(flatten([[substring('  ' || w || ' ', i, 3) for i in range(1, length(w) + 2)] for w in regexp_extract_all(lower(v), '[\p{L}\p{N}]+')])) AS t FROM (SELECT DISTINCT first_name AS v FROM customer_clean WHERE first_name IS NOT NULL)) b ON a.v < b.v WHERE len(a.t) > 0 AND len(b.t) > 0) WHERE 5 * shared >= 4 * "union"
