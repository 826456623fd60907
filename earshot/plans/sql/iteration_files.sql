-- iteration_files: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
ip AS (  -- the example iteration 4 and its project
    SELECT m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id WHERE i.id = 4
)
SELECT r.path, r.name AS file_name
FROM reach r JOIN projects p ON p.id = r.project_id JOIN ip ON ip.project_id = r.project_id
