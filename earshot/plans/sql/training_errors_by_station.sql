-- training_errors_by_station: reference statement of what the job returns (DuckDB dialect).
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
),
reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
its AS (SELECT i.id AS iteration_id, m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id),
st AS (SELECT DISTINCT name AS file_name, project_id, station_id FROM reach WHERE name IS NOT NULL)
SELECT e.iteration_id, st.station_id, count(*) AS mistakes, count(DISTINCT e.file_name) AS files
FROM errors e LEFT JOIN its ON its.iteration_id = e.iteration_id
LEFT JOIN st ON st.file_name = e.file_name AND st.project_id = its.project_id
GROUP BY 1, 2
