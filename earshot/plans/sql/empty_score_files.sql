-- empty_score_files: reference statement of what the job returns (DuckDB dialect).
WITH staged AS (
    SELECT iteration_id, file_name, path,
           CASE WHEN json_valid(results_json)
                THEN from_json(results_json, '[{"offset": "FLOAT", "scores": [{"label_id": "VARCHAR", "probability": "FLOAT"}]}]')
           END AS results
    FROM staged_scores
)
SELECT iteration_id, file_name, path, CASE WHEN results IS NULL THEN 'invalid' ELSE 'empty' END AS reason
FROM staged WHERE results IS NULL OR len(results) = 0
