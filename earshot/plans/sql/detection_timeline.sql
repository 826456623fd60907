-- detection_timeline: reference statement of what the job returns (DuckDB dialect).
WITH staged AS (
    SELECT iteration_id, file_name,
           CASE WHEN json_valid(results_json)
                THEN from_json(results_json, '[{"offset": "FLOAT", "scores": [{"label_id": "VARCHAR", "probability": "FLOAT"}]}]')
           END AS results
    FROM staged_scores
),
windows AS (SELECT iteration_id, file_name, unnest(results) AS w FROM staged),
sc AS (SELECT iteration_id, file_name, w."offset" AS "offset", unnest(w.scores) AS s FROM windows),
det AS (
    SELECT iteration_id, file_name, "offset", TRY_CAST(s.label_id AS INTEGER) AS label_id
    FROM sc WHERE CAST(s.probability AS DOUBLE) >= 0.5
),
reach AS (
    SELECT a.name, s.id AS station_id, s.project_id
    FROM audio_files a JOIN equipment e ON a.sn = e.serial_number JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL AND a.name IS NOT NULL
),
st AS (SELECT DISTINCT name AS file_name, project_id, station_id FROM reach),
its AS (SELECT i.id AS iteration_id, m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id),
timed AS (
    SELECT d.iteration_id, st.station_id, d.label_id, d.file_name,
           CAST(try_strptime(regexp_extract(d.file_name, '_([0-9]{8}_[0-9]{6})\.[^.]*$', 1), '%Y%m%d_%H%M%S')
                + to_microseconds(CAST(round(CAST(d."offset" AS DOUBLE) * 1000000) AS BIGINT)) AS DATE) AS day
    FROM det d JOIN its ON its.iteration_id = d.iteration_id
    JOIN st ON st.file_name = d.file_name AND st.project_id = its.project_id
)
SELECT iteration_id, station_id, label_id, day, count(*) AS detections, count(DISTINCT file_name) AS files
FROM timed GROUP BY 1, 2, 3, 4
