-- detections_per_station: reference statement of what the job returns (DuckDB dialect).
WITH staged AS (
    SELECT iteration_id, file_name, path,
           CASE WHEN json_valid(results_json)
                THEN from_json(results_json, '[{"offset": "FLOAT", "scores": [{"label_id": "VARCHAR", "probability": "FLOAT"}]}]')
           END AS results
    FROM staged_scores
),
windows AS (SELECT iteration_id, file_name, unnest(results) AS w FROM staged),
scores AS (
    SELECT iteration_id, file_name, w."offset" AS "offset", unnest(w.scores) AS s FROM windows
),
exploded AS (
    SELECT iteration_id, file_name, "offset", TRY_CAST(s.label_id AS INTEGER) AS label_id, s.probability AS probability
    FROM scores
),
reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
det AS (SELECT * FROM exploded WHERE CAST(probability AS DOUBLE) >= 0.5),
its AS (SELECT i.id AS iteration_id, m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id),
st AS (SELECT DISTINCT name AS file_name, project_id, station_id FROM reach WHERE name IS NOT NULL)
SELECT d.iteration_id, st.station_id, d.label_id, count(*) AS detections, count(DISTINCT d.file_name) AS files
FROM det d JOIN its ON its.iteration_id = d.iteration_id
JOIN st ON st.file_name = d.file_name AND st.project_id = its.project_id
GROUP BY 1, 2, 3
