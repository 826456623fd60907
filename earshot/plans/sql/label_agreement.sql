-- label_agreement: reference statement of what the job returns (DuckDB dialect).
SELECT file_name, "offset", count(DISTINCT user_id) AS users, count(DISTINCT label_id) AS labels,
       count(*) AS rows, count(DISTINCT label_id) = 1 AS agree
FROM labeled_clips
WHERE file_name IS NOT NULL AND "offset" IS NOT NULL
GROUP BY file_name, "offset"
HAVING count(DISTINCT user_id) >= 2
