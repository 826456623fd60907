-- parse_training_errors: reference statement of what the job returns (DuckDB dialect).
WITH reports AS (
    SELECT CAST(regexp_extract(path, '^/iterations/([0-9]+)$', 1) AS BIGINT) AS iteration_id, decode(content) AS text
    FROM lake_files WHERE name = 'eval.txt' AND regexp_matches(path, '^/iterations/[0-9]+$')
),
entries AS (
    SELECT iteration_id,
           unnest(regexp_extract_all(text, '/[0-9]+-([^\r\n]*)\.wav-([0-9]+\.[0-9]+)\.wav\.npz *: should be ([0-9]*) but came out as ([0-9]*)', 1)) AS f,
           unnest(regexp_extract_all(text, '/[0-9]+-([^\r\n]*)\.wav-([0-9]+\.[0-9]+)\.wav\.npz *: should be ([0-9]*) but came out as ([0-9]*)', 2)) AS o,
           unnest(regexp_extract_all(text, '/[0-9]+-([^\r\n]*)\.wav-([0-9]+\.[0-9]+)\.wav\.npz *: should be ([0-9]*) but came out as ([0-9]*)', 3)) AS a,
           unnest(regexp_extract_all(text, '/[0-9]+-([^\r\n]*)\.wav-([0-9]+\.[0-9]+)\.wav\.npz *: should be ([0-9]*) but came out as ([0-9]*)', 4)) AS b
    FROM reports
),
errors AS (
    SELECT iteration_id, f || '.wav' AS file_name, TRY_CAST(o AS DOUBLE) AS "offset",
           TRY_CAST(a AS INTEGER) AS should_be_id, TRY_CAST(b AS INTEGER) AS came_out_id, f
    FROM entries
)
SELECT iteration_id, file_name, "offset", should_be_id, came_out_id FROM errors
