-- duplicate_recordings: reference statement of what the job returns (DuckDB dialect).
SELECT name AS file_name, count(*) AS rows, count(DISTINCT path) AS paths, min(path) AS chosen_path
FROM audio_files WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
