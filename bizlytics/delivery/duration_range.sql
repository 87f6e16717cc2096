-- Longest minus shortest leading minute count.
SELECT CAST(MAX(d) - MIN(d) AS BIGINT) AS time_diff
FROM (
  SELECT TRY_CAST(regexp_extract(duration, '^([0-9]+)', 1) AS BIGINT) AS d
  FROM runner_orders
  WHERE duration IS NOT NULL AND duration <> 'null'
)
