-- field_accuracy: reference statement of what the job returns (DuckDB dialect).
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
sure AS (
    SELECT DISTINCT file_name, "offset" AS o, label_id FROM labeled_clips
    WHERE certain AND "offset" IS NOT NULL AND NOT isnan("offset")
),
det AS (
    SELECT DISTINCT iteration_id, file_name, CAST("offset" AS DOUBLE) AS o, CAST(label_id AS BIGINT) AS class_id
    FROM exploded WHERE CAST(probability AS DOUBLE) >= 0.5
),
spot AS (
    SELECT DISTINCT m.iteration_id, s.file_name, s.o,
           CASE WHEN m.combine_with_id IS NULL OR m.combine_with_id = 0 THEN m.label_id ELSE m.combine_with_id END AS class_id
    FROM sure s JOIN model_labels m ON m.label_id = s.label_id
    WHERE EXISTS (SELECT 1 FROM exploded e WHERE e.iteration_id = m.iteration_id AND e.file_name = s.file_name)
),
sides AS (
    SELECT iteration_id, class_id, 1 AS d,
           CAST(EXISTS (SELECT 1 FROM sure s WHERE s.file_name = det.file_name AND abs(s.o - det.o) < 4) AS INT) AS j,
           CAST(EXISTS (SELECT 1 FROM spot s WHERE s.iteration_id = det.iteration_id AND s.class_id = det.class_id
                                               AND s.file_name = det.file_name AND abs(s.o - det.o) < 4) AS INT) AS c,
           0 AS s, 0 AS f
    FROM det
    UNION ALL
    SELECT iteration_id, class_id, 0, 0, 0, 1,
           CAST(EXISTS (SELECT 1 FROM det d WHERE d.iteration_id = spot.iteration_id AND d.class_id = spot.class_id
                                              AND d.file_name = spot.file_name AND abs(d.o - spot.o) < 4) AS INT)
    FROM spot
)
SELECT iteration_id, class_id, CAST(sum(d) AS BIGINT) AS detections, CAST(sum(j) AS BIGINT) AS judged,
       CAST(sum(c) AS BIGINT) AS confirmed, CAST(sum(s) AS BIGINT) AS spots, CAST(sum(f) AS BIGINT) AS found,
       CAST(sum(c) AS DOUBLE) / nullif(sum(j), 0) AS "precision", CAST(sum(f) AS DOUBLE) / nullif(sum(s), 0) AS recall
FROM sides GROUP BY iteration_id, class_id
