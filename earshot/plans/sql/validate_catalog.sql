-- validate_catalog: reference statement of what the job returns (DuckDB dialect).
WITH
af AS (
    SELECT 'audio_files' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE name IS NULL) AS null_name,
               count(*) FILTER (WHERE path IS NULL) AS null_path,
               count(*) FILTER (WHERE sn IS NULL OR sn NOT IN (SELECT serial_number FROM equipment WHERE serial_number IS NOT NULL)) AS unknown_recorder,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audio_files)) AS repeated_row
        FROM audio_files)
),
lc AS (
    SELECT count(*) FILTER (WHERE file_name IS NULL OR file_name NOT IN (SELECT name FROM audio_files WHERE name IS NOT NULL)) AS unknown_file,
           count(*) FILTER (WHERE "offset" IS NULL OR isnan("offset") OR "offset" < 0) AS bad_offset,
           count(*) FILTER (WHERE label_id IS NULL OR label_id NOT IN (SELECT id FROM sound_labels)) AS unknown_label,
           count(*) FILTER (WHERE sub_label_id IS NOT NULL AND sub_label_id NOT IN (SELECT id FROM sound_labels)) AS unknown_sub_label,
           count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM users)) AS unknown_user,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labeled_clips)) AS repeated_row
    FROM labeled_clips
),
ms AS (
    SELECT count(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects)) AS unknown_project
    FROM monitoring_stations
),
eq AS (
    SELECT count(*) FILTER (WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM monitoring_stations)) AS unknown_station
    FROM equipment
),
ml AS (
    SELECT count(*) FILTER (WHERE iteration_id IS NULL OR iteration_id NOT IN (SELECT id FROM model_iterations)) AS unknown_iteration,
           count(*) FILTER (WHERE label_id IS NULL OR label_id NOT IN (SELECT id FROM sound_labels)) AS unknown_label,
           count(*) FILTER (WHERE combine_with_id IS NOT NULL AND combine_with_id <> 0
                            AND combine_with_id NOT IN (SELECT id FROM sound_labels)) AS unknown_merge_target
    FROM model_labels
)
SELECT 'audio_files' AS table_name, 'null_name' AS issue, null_name AS rows FROM af
UNION ALL SELECT 'audio_files', 'null_path', null_path FROM af
UNION ALL SELECT 'audio_files', 'unknown_recorder', unknown_recorder FROM af
UNION ALL SELECT 'audio_files', 'repeated_row', repeated_row FROM af
UNION ALL SELECT 'labeled_clips', 'unknown_file', unknown_file FROM lc
UNION ALL SELECT 'labeled_clips', 'bad_offset', bad_offset FROM lc
UNION ALL SELECT 'labeled_clips', 'unknown_label', unknown_label FROM lc
UNION ALL SELECT 'labeled_clips', 'unknown_sub_label', unknown_sub_label FROM lc
UNION ALL SELECT 'labeled_clips', 'unknown_user', unknown_user FROM lc
UNION ALL SELECT 'labeled_clips', 'repeated_row', repeated_row FROM lc
UNION ALL SELECT 'monitoring_stations', 'unknown_project', unknown_project FROM ms
UNION ALL SELECT 'equipment', 'unknown_station', unknown_station FROM eq
UNION ALL SELECT 'model_labels', 'unknown_iteration', unknown_iteration FROM ml
UNION ALL SELECT 'model_labels', 'unknown_label', unknown_label FROM ml
UNION ALL SELECT 'model_labels', 'unknown_merge_target', unknown_merge_target FROM ml
