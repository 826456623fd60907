-- upload_counts: reference statement of what the job returns (DuckDB dialect).
SELECT ml.iteration_id, ml.label_id, min(coalesce(ml.combine_with_id, 0)) AS combine_with_id,
       (SELECT count(*) FROM lake_files l
        WHERE l.path = '/training data/uploads/' || CAST(ml.label_id AS VARCHAR) AND ends_with(l.name, '.wav')) AS copied
FROM model_labels ml
GROUP BY ml.iteration_id, ml.label_id
