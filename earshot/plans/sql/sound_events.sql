-- sound_events: reference statement of what the job returns (DuckDB dialect).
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
det AS (
    SELECT iteration_id, file_name, label_id, CAST("offset" AS DOUBLE) AS o, max(probability) AS p
    FROM exploded WHERE CAST(probability AS DOUBLE) >= 0.5 GROUP BY ALL
),
firsts AS (
    SELECT * FROM det d WHERE NOT EXISTS (
        SELECT 1 FROM det b WHERE b.iteration_id = d.iteration_id AND b.file_name = d.file_name AND b.label_id = d.label_id
                              AND b.o + 4 = d.o)
),
placed AS (
    SELECT d.*, (SELECT max(f.o) FROM firsts f WHERE f.iteration_id = d.iteration_id AND f.file_name = d.file_name
                                                 AND f.label_id = d.label_id AND f.o <= d.o) AS start_offset
    FROM det d
)
SELECT iteration_id, file_name, label_id, start_offset, max(o) + 4 AS end_offset, count(*) AS windows,
       max(p) AS peak_probability
FROM placed GROUP BY iteration_id, file_name, label_id, start_offset
