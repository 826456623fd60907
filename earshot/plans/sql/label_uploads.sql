-- label_uploads: reference statement of what the job returns (DuckDB dialect).
WITH up AS (
    SELECT path, name FROM lake_files
    WHERE regexp_matches(path, '^/training data/uploads/[0-9]+$') AND ends_with(name, '.wav')
)
SELECT ml.iteration_id, ml.label_id, ml.combine_with_id,
       CASE WHEN ml.combine_with_id IS NULL OR ml.combine_with_id = 0 THEN ml.label_id ELSE ml.combine_with_id END AS class_id,
       up.path AS upload_path, up.name AS upload_name
FROM model_labels ml LEFT JOIN up ON up.path = '/training data/uploads/' || CAST(ml.label_id AS VARCHAR)
