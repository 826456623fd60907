-- unlabelled_recordings: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
)
SELECT r.project_id, r.name AS file_name, min(r.path) AS path
FROM reach r JOIN projects p ON p.id = r.project_id
WHERE r.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM labeled_clips c WHERE c.file_name = r.name)
GROUP BY r.project_id, r.name
