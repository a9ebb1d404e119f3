-- customer_match_ledger: DuckDB statement of the query's result over the landed tables.
WITH customer_clean AS (
  SELECT id, nullif(regexp_replace(trim(customer_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS customer_id, nullif(regexp_replace(trim(first_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS first_name, nullif(regexp_replace(trim(last_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS last_name, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(date_of_birth), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS date_of_birth, nullif(regexp_replace(trim(account_status), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS account_status, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, nullif(regexp_replace(trim(source_system), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS source_system, created_date, updated_date FROM stg_customer
),
customer_loaded AS (
  SELECT id, customer_id, first_name, last_name, email_address, phone_number, address, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN CAST(try_strptime(CAST(CASE WHEN CAST(split_part(date_of_birth, '/', 3) AS INTEGER) <= 24 THEN 2000 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) ELSE 1900 + CAST(split_part(date_of_birth, '/', 3) AS INTEGER) END AS VARCHAR) || '-' || split_part(date_of_birth, '/', 1) || '-' || split_part(date_of_birth, '/', 2), '%Y-%m-%d') AS DATE) END AS date_of_birth, account_status, country, source_system, created_date, updated_date, false AS mdm_complete FROM customer_clean WHERE customer_id IS NOT NULL AND coalesce(length(customer_id), 0) <= 100 AND coalesce(length(first_name), 0) <= 160 AND coalesce(length(last_name), 0) <= 160 AND coalesce(length(email_address), 0) <= 200 AND coalesce(length(phone_number), 0) <= 40 AND coalesce(length(address), 0) <= 400 AND coalesce(length(account_status), 0) <= 20 AND coalesce(length(country), 0) <= 100 AND coalesce(length(source_system), 0) <= 50
),
r1 AS (
  SELECT a.id AS matched_id_1, b.id AS matched_id_2, 1 AS rule_number FROM customer_loaded a JOIN customer_loaded b ON a.id < b.id AND a.first_name = b.first_name AND a.last_name = b.last_name AND a.email_address = b.email_address
),
r2 AS (
  SELECT DISTINCT a.id AS matched_id_1, b.id AS matched_id_2, 2 AS rule_number FROM customer_loaded a JOIN customer_loaded b ON a.id < b.id AND (a.first_name = b.first_name OR a.last_name = b.last_name) AND (a.email_address = b.email_address OR a.date_of_birth = b.date_of_birth)
),
r3 AS (
  SELECT DISTINCT a.id AS matched_id_1, b.id AS matched_id_2, 3 AS rule_number FROM customer_loaded a JOIN customer_loaded b ON a.id < b.id AND a.first_name = b.first_name AND (a.phone_number = b.phone_number OR a.address = b.address)
),
tg AS (
  SELECT id, list_distinct(flatten([[substring('  ' || w || ' ', i, 3) for i in range(1, length(w) + 2)] for w in regexp_extract_all(lower(first_name), '[\p{L}\p{N}]+')])) AS tf, list_distinct(flatten([[substring('  ' || w || ' ', i, 3) for i in range(1, length(w) + 2)] for w in regexp_extract_all(lower(last_name), '[\p{L}\p{N}]+')])) AS tl FROM customer_loaded WHERE first_name IS NOT NULL AND last_name IS NOT NULL
),
r4s AS (
  SELECT a.id AS matched_id_1, b.id AS matched_id_2, len(list_intersect(a.tf, b.tf)) AS fs, len(list_distinct(a.tf || b.tf)) AS fu, len(list_intersect(a.tl, b.tl)) AS ls, len(list_distinct(a.tl || b.tl)) AS lu FROM tg a JOIN tg b ON a.id < b.id WHERE len(a.tf) > 0 AND len(b.tf) > 0 AND len(a.tl) > 0 AND len(b.tl) > 0
),
r4 AS (
  SELECT matched_id_1, matched_id_2, 4 AS rule_number FROM r4s WHERE 5 * fs >= 4 * fu AND 5 * ls >= 4 * lu
),
ledger AS (
  SELECT matched_id_1, matched_id_2, rule_number, 'pending' AS status FROM (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4)
)
SELECT * FROM ledger
