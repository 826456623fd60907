-- threshold_sweep: reference statement of what the job returns (DuckDB dialect).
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
),
grid AS (SELECT DISTINCT iteration_id, label_id FROM exploded),
ts AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)
SELECT g.iteration_id, g.label_id, ts.threshold,
       (SELECT count(*) FROM exploded e WHERE e.iteration_id = g.iteration_id AND e.label_id IS NOT DISTINCT FROM g.label_id
          AND CAST(e.probability AS DOUBLE) >= ts.threshold) AS detections,
       (SELECT count(DISTINCT e.file_name) FROM exploded e WHERE e.iteration_id = g.iteration_id
          AND e.label_id IS NOT DISTINCT FROM g.label_id AND CAST(e.probability AS DOUBLE) >= ts.threshold) AS files
FROM grid g, ts
