-- label_drift: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IN (SELECT id FROM projects)
),
its AS (SELECT DISTINCT i.id AS iteration_id, m.project_id, i.updated FROM model_iterations i JOIN ml_models m ON m.id = i.model_id),
chosen AS (
    SELECT DISTINCT iteration_id, label_id,
           CASE WHEN combine_with_id IS NULL OR combine_with_id = 0 THEN label_id ELSE combine_with_id END AS class_id
    FROM model_labels
),
counts AS (
    SELECT its.iteration_id, ch.class_id, count(*) FILTER (WHERE c.modified <= its.updated) AS labels_then, count(*) AS labels_now
    FROM labeled_clips c JOIN chosen ch ON ch.label_id = c.label_id JOIN its ON its.iteration_id = ch.iteration_id
    WHERE c.certain AND c.modified IS NOT NULL
      AND EXISTS (SELECT 1 FROM reach WHERE reach.project_id = its.project_id AND reach.name = c.file_name)
    GROUP BY ALL
),
sums AS (SELECT iteration_id, sum(labels_then) AS t, sum(labels_now) AS n FROM counts GROUP BY iteration_id)
SELECT iteration_id, class_id, labels_then, labels_now, CAST(labels_then AS DOUBLE) / nullif(t, 0) AS share_then,
       CAST(labels_now AS DOUBLE) / n AS share_now,
       CAST(labels_now AS DOUBLE) / n - CAST(labels_then AS DOUBLE) / nullif(t, 0) AS change,
       CASE WHEN t > 0 THEN row_number() OVER (PARTITION BY iteration_id ORDER BY abs(labels_now * t - labels_then * n) DESC, class_id) END AS position
FROM counts JOIN sums USING (iteration_id)
