-- next_iteration: reference statement of what the job returns (DuckDB dialect).
SELECT id, model_id, updated, status FROM model_iterations
WHERE status IN ('ready_to_train', 'ready_to_run')
ORDER BY updated, id LIMIT 1
