-- Columns of readings with NULLs, worst first.
SELECT CAST(row_number() OVER (ORDER BY n_null DESC, column_name) AS INTEGER) AS rank, column_name, n_null, pct_null
FROM ({null_profile}) WHERE n_null > 0
