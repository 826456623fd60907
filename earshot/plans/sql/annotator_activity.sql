-- annotator_activity: reference statement of what the job returns (DuckDB dialect).
SELECT c.user_id, u.name, count(*) AS labels, count(DISTINCT c.file_name) AS files,
       count(*) FILTER (WHERE c.certain) AS certain_labels,
       min(c.modified) AS first_modified, max(c.modified) AS last_modified
FROM labeled_clips c LEFT JOIN users u ON u.id = c.user_id
GROUP BY c.user_id, u.name
