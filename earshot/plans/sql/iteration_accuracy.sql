-- iteration_accuracy: reference statement of what the job returns (DuckDB dialect).
WITH reports AS (
    SELECT CAST(regexp_extract(path, '^/iterations/([0-9]+)$', 1) AS BIGINT) AS iteration_id, decode(content) AS text
    FROM lake_files WHERE name = 'eval.txt' AND regexp_matches(path, '^/iterations/[0-9]+$')
),
summary AS (
    SELECT iteration_id,
           CASE WHEN regexp_matches(text, 'Found [0-9]* total mistakes out of [0-9]*')
                THEN TRY_CAST(regexp_extract(text, 'Found ([0-9]*) total mistakes out of ([0-9]*)', 1) AS BIGINT) END AS m,
           CASE WHEN regexp_matches(text, 'Found [0-9]* total mistakes out of [0-9]*')
                THEN TRY_CAST(regexp_extract(text, 'Found ([0-9]*) total mistakes out of ([0-9]*)', 2) AS BIGINT) END AS n
    FROM reports
)
SELECT iteration_id, m AS mistakes, n AS total,
       CASE WHEN m IS NULL OR n IS NULL OR n = 0 THEN NULL
            ELSE CAST(floor((20000 * (n - m) + n) / (2 * n)) AS DOUBLE) / 100 END AS accuracy
FROM summary
