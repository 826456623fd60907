-- labels_per_month: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
pf AS (SELECT DISTINCT project_id, name FROM reach WHERE name IS NOT NULL)
SELECT pf.project_id, date_trunc('month', c.modified) AS month, count(*) AS labels,
       count(*) FILTER (WHERE c.certain) AS certain_labels
FROM labeled_clips c JOIN pf ON pf.name = c.file_name
GROUP BY 1, 2
