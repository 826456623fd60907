-- labeling_queue: reference statement of what the job returns (DuckDB dialect).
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
best AS (
    SELECT iteration_id, file_name, "offset", label_id, max(probability) AS p FROM exploded
    WHERE probability IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER w AS r, lead(p) OVER w AS next FROM best
    WINDOW w AS (PARTITION BY iteration_id, file_name, "offset" ORDER BY p DESC, label_id)
),
wins AS (
    SELECT iteration_id, file_name, "offset", label_id, p AS probability,
           CAST(p AS DOUBLE) - coalesce(CAST(next AS DOUBLE), 0) AS margin,
           EXISTS (SELECT 1 FROM labeled_clips l WHERE l.file_name = ranked.file_name AND NOT isnan(l."offset")
                                                   AND abs(l."offset" - ranked."offset") < 4) AS labelled
    FROM ranked WHERE r = 1 AND p > 0
)
SELECT *, row_number() OVER (PARTITION BY iteration_id ORDER BY labelled, margin, encode(file_name), "offset") AS position
FROM wins
