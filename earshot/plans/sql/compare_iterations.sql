-- compare_iterations: reference statement of what the job returns (DuckDB dialect).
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
its AS (
    SELECT DISTINCT i.id AS iteration_id, m.project_id FROM model_iterations i JOIN ml_models m ON m.id = i.model_id
    WHERE m.project_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.iteration_id AS a, b.iteration_id AS b FROM its a JOIN its b
    ON a.project_id = b.project_id AND a.iteration_id < b.iteration_id
),
wins AS (SELECT DISTINCT iteration_id, file_name, "offset" FROM exploded),
common AS (
    SELECT p.a, p.b, x.file_name, x."offset" FROM pairs p JOIN wins x ON x.iteration_id = p.a
    JOIN wins y ON y.iteration_id = p.b AND y.file_name = x.file_name AND y."offset" = x."offset"
),
totals AS (SELECT a, b, count(*) AS windows FROM common GROUP BY a, b),
each AS (
    SELECT c.a, c.b, c.file_name, c."offset", e.label_id,
           bool_or(e.iteration_id = c.a AND CAST(e.probability AS DOUBLE) >= 0.5) AS by_a,
           bool_or(e.iteration_id = c.b AND CAST(e.probability AS DOUBLE) >= 0.5) AS by_b
    FROM common c JOIN exploded e ON e.iteration_id IN (c.a, c.b) AND e.file_name = c.file_name AND e."offset" = c."offset"
    WHERE e.label_id IS NOT NULL GROUP BY ALL
)
SELECT a AS iteration_a, b AS iteration_b, label_id, any_value(windows) AS windows,
       count(*) FILTER (WHERE by_a AND by_b) AS "both", count(*) FILTER (WHERE by_a AND NOT by_b) AS only_a,
       count(*) FILTER (WHERE by_b AND NOT by_a) AS only_b
FROM each JOIN totals USING (a, b) GROUP BY a, b, label_id
