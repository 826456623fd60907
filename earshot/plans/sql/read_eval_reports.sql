-- read_eval_reports: reference statement of what the job returns (DuckDB dialect).
WITH reports AS (
    SELECT CAST(regexp_extract(path, '^/iterations/([0-9]+)$', 1) AS BIGINT) AS iteration_id, decode(content) AS text
    FROM lake_files WHERE name = 'eval.txt' AND regexp_matches(path, '^/iterations/[0-9]+$')
)
SELECT * FROM reports
