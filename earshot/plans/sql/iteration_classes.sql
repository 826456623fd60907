-- iteration_classes: reference statement of what the job returns (DuckDB dialect).
SELECT iteration_id, label_id, combine_with_id, CASE WHEN combine_with_id IS NULL OR combine_with_id = 0 THEN label_id ELSE combine_with_id END AS class_id FROM model_labels
