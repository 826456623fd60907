-- detect_from_staged_scores: reference statement of what the job returns (DuckDB dialect).
WITH staged AS (
    SELECT iteration_id, file_name, path,
           CASE WHEN json_valid(results_json)
                THEN from_json(results_json, '[{"offset": "FLOAT", "scores": [{"label_id": "VARCHAR", "probability": "FLOAT"}]}]')
           END AS results
    FROM staged_scores
),
windows AS (SELECT iteration_id, file_name, unnest(results) AS w FROM staged),
scores AS (
    SELECT iteration_id, file_name, w."offset" AS "offset", unnest(w.scores) AS s FROM windows
),
exploded AS (
    SELECT iteration_id, file_name, "offset", TRY_CAST(s.label_id AS INTEGER) AS label_id, s.probability AS probability
    FROM scores
)  -- the example iteration 4 at threshold 0.5
SELECT iteration_id, file_name, "offset", 4.0 AS duration, label_id, probability
FROM exploded WHERE iteration_id = 4 AND CAST(probability AS DOUBLE) >= 0.5
