-- class_balance: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
),
ip AS (  -- the example iteration 4 and its project
    SELECT m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id WHERE i.id = 4
),
tc AS (
    SELECT r.path, c.file_name, c."offset", c.label_id, ml.combine_with_id
    FROM model_labels ml
    JOIN labeled_clips c ON c.label_id = ml.label_id AND c.certain
    JOIN reach r ON r.name = c.file_name
    JOIN projects p ON p.id = r.project_id
    JOIN ip ON ip.project_id = r.project_id
    WHERE ml.iteration_id = 4
),
samples AS (
    SELECT class_id, sample_name, min(label_id) AS label_id, min(file_name) AS file_name,
           min("offset") AS "offset", min(path) AS path
    FROM (SELECT CASE WHEN combine_with_id IS NULL OR combine_with_id = 0 THEN label_id ELSE combine_with_id END AS class_id,
                 CAST(label_id AS VARCHAR) || '-' || file_name || '-' || CAST("offset" AS VARCHAR) || '.wav' AS sample_name,
                 label_id, file_name, "offset", path
          FROM tc)
    GROUP BY class_id, sample_name
),
ups AS (
    SELECT CASE WHEN ml.combine_with_id IS NULL OR ml.combine_with_id = 0 THEN ml.label_id ELSE ml.combine_with_id END AS class_id,
           l.name AS sample_name, 'upload' AS origin, ml.label_id, CAST(NULL AS VARCHAR) AS file_name,
           CAST(NULL AS DOUBLE) AS "offset", l.path, 1 AS rnk
    FROM model_labels ml
    JOIN lake_files l ON l.path = '/training data/uploads/' || CAST(ml.label_id AS VARCHAR) AND ends_with(l.name, '.wav')
    WHERE ml.iteration_id = 4
),
tset AS (
    SELECT class_id, sample_name, origin, label_id, file_name, "offset", path
    FROM (SELECT class_id, sample_name, 'clip' AS origin, label_id, file_name, "offset", path, 0 AS rnk FROM samples
          UNION ALL SELECT * FROM ups)
    QUALIFY row_number() OVER (PARTITION BY class_id, sample_name ORDER BY rnk DESC, label_id DESC) = 1
)
SELECT class_id, count(*) FILTER (WHERE origin = 'clip') AS clips, count(*) FILTER (WHERE origin = 'upload') AS uploads,
       count(*) AS samples
FROM tset GROUP BY class_id
