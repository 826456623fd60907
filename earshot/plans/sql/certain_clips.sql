-- certain_clips: reference statement of what the job returns (DuckDB dialect).
SELECT * FROM labeled_clips WHERE certain
