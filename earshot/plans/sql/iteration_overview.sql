-- iteration_overview: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
recs AS (SELECT project_id, count(DISTINCT name) AS recordings FROM reach GROUP BY project_id),
lab AS (SELECT iteration_id, count(*) AS labels, count(DISTINCT CASE WHEN combine_with_id IS NULL OR combine_with_id = 0 THEN label_id ELSE combine_with_id END) AS classes FROM model_labels GROUP BY iteration_id)
SELECT i.id, i.status, m.project_id, coalesce(lab.labels, 0) AS labels, coalesce(lab.classes, 0) AS classes,
       coalesce(recs.recordings, 0) AS recordings, i.accuracy
FROM model_iterations i
LEFT JOIN ml_models m ON m.id = i.model_id
LEFT JOIN lab ON lab.iteration_id = i.id
LEFT JOIN recs ON recs.project_id = m.project_id
