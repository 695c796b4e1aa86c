-- Normalised headers of the shop and order tables.
WITH c AS (
    SELECT table_name, column_index, column_name,
           regexp_replace(regexp_replace(replace(regexp_replace(column_name, '\[.*?\]', '', 'g'), '#', 'num'), '\s+', '_', 'g'),
                          CASE WHEN table_name = 'deliveries' THEN '[^A-Za-z0-9_\s.]' ELSE '[^A-Za-z0-9_\s]' END, '', 'g') AS n
    FROM duckdb_columns() WHERE table_name IN ('retail', 'deliveries')
)
SELECT table_name, column_index::INTEGER AS position, column_name AS source_name, lower(trim(n)) AS clean_name FROM c
