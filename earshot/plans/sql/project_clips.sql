-- project_clips: reference statement of what the job returns (DuckDB dialect).
WITH reach AS (
    SELECT a.name, a.path, s.id AS station_id, s.project_id
    FROM audio_files a
    JOIN equipment e ON a.sn = e.serial_number
    JOIN monitoring_stations s ON s.id = e.station_id
    WHERE s.project_id IS NOT NULL
)  -- the example project 'Ridge Basin Survey'
SELECT r.path, c.file_name, c."offset", l.name AS label, sl.name AS sub_label, c.certain, c.notes, c.modified,
       u.name AS "user"
FROM labeled_clips c
JOIN reach r ON r.name = c.file_name
JOIN projects p ON p.id = r.project_id AND p.name = 'Ridge Basin Survey'
JOIN sound_labels l ON l.id = c.label_id
JOIN users u ON u.id = c.user_id
LEFT JOIN sound_labels sl ON sl.id = c.sub_label_id
