-- delta_rows_since_marks: DuckDB statement of the query's result over the landed tables.
SELECT s.id, s.created_date, s.updated_date, s.created_date < TIMESTAMP '2024-07-01' AS is_reload FROM stg_customer s, (SELECT max(created_date) AS mc, max(updated_date) AS mu FROM stg_customer WHERE created_date < TIMESTAMP '2024-07-01') m WHERE s.created_date > m.mc OR s.updated_date > m.mu
