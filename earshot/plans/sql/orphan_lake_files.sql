-- orphan_lake_files: reference statement of what the job returns (DuckDB dialect).
SELECT l.path, l.name, l.length
FROM lake_files l
WHERE starts_with(l.path, '/lake/')
  AND NOT EXISTS (SELECT 1 FROM audio_files a WHERE a.path = l.path AND a.name = l.name)
