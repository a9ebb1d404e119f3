-- staging_csv_roundtrip: DuckDB statement of the query's result over the landed tables.
SELECT nullif(customer_id, '') AS customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(email_address, '') AS email_address, nullif(phone_number, '') AS phone_number, nullif(address, '') AS address, nullif(date_of_birth, '') AS date_of_birth, nullif(account_status, '') AS account_status, nullif(country, '') AS country, nullif(source_system, '') AS source_system FROM stg_customer
