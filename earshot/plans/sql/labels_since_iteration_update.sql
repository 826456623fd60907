-- labels_since_iteration_update: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
its AS (SELECT i.id AS iteration_id, m.project_id, i.updated FROM model_iterations i JOIN ml_models m ON m.id = i.model_id),
chosen AS (SELECT DISTINCT iteration_id, label_id FROM model_labels WHERE label_id IS NOT NULL),
pf AS (SELECT DISTINCT project_id, name FROM reach WHERE name IS NOT NULL),
counted AS (
    SELECT its.iteration_id, count(*) AS all_labels, count(*) FILTER (WHERE c.modified > its.updated) AS newer_labels
    FROM labeled_clips c
    JOIN chosen ch ON ch.label_id = c.label_id
    JOIN its ON its.iteration_id = ch.iteration_id
    WHERE c.certain AND EXISTS (SELECT 1 FROM pf WHERE pf.project_id = its.project_id AND pf.name = c.file_name)
    GROUP BY its.iteration_id
)
SELECT i.id AS iteration_id, i.status, i.updated, coalesce(counted.all_labels, 0) AS all_labels,
       coalesce(counted.newer_labels, 0) AS newer_labels
FROM model_iterations i LEFT JOIN counted ON counted.iteration_id = i.id
