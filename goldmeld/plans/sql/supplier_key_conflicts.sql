-- supplier_key_conflicts: DuckDB statement of the query's result over the landed tables.
WITH supplier_clean AS (
  SELECT id, nullif(regexp_replace(trim(supplier_id), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS supplier_id, nullif(regexp_replace(trim(supplier_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS supplier_name, nullif(regexp_replace(trim(contact_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS contact_name, nullif(regexp_replace(trim(phone_number), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS phone_number, nullif(regexp_replace(trim(email_address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS email_address, nullif(regexp_replace(trim(address), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS address, nullif(regexp_replace(trim(country), '[ \t\n\r\x0B\f]+', ' ', 'g'), '') AS country, created_date, updated_date FROM stg_supplier
),
supplier_loaded AS (
  SELECT id, supplier_id, supplier_name, contact_name, phone_number, email_address, address, country, created_date, updated_date, false AS mdm_complete FROM supplier_clean WHERE supplier_id IS NOT NULL AND coalesce(length(supplier_id), 0) <= 100 AND coalesce(length(country), 0) <= 100 AND coalesce(length(supplier_name), 0) <= 200 AND coalesce(length(contact_name), 0) <= 200 AND coalesce(length(email_address), 0) <= 200 AND coalesce(length(phone_number), 0) <= 40 AND coalesce(length(address), 0) <= 400
)
SELECT l.supplier_id, n_records, n_contacts, n_phones, n_emails, n_addresses, l.phone_number AS latest_phone, l.email_address AS latest_email, (l.phone_number IS NULL AND n_phones > 0) OR (l.email_address IS NULL AND n_emails > 0) AS lost_contact
FROM (SELECT supplier_id, max(id) AS id, count(*) AS n_records, count(DISTINCT contact_name) AS n_contacts, count(DISTINCT phone_number) AS n_phones, count(DISTINCT email_address) AS n_emails, count(DISTINCT address) AS n_addresses FROM supplier_loaded GROUP BY supplier_id HAVING count(*) >= 2) k
JOIN supplier_loaded l ON l.id = k.id
