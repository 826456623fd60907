-- list_uploads: reference statement of what the job returns (DuckDB dialect).
SELECT CAST(regexp_extract(path, '^/training data/uploads/([0-9]+)$', 1) AS BIGINT) AS label_id, name,
       ends_with(name, '.wav') AS wav, length
FROM lake_files WHERE regexp_matches(path, '^/training data/uploads/[0-9]+$')
