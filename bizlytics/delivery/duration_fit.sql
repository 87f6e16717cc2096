-- Least-squares line of duration on distance over distinct delivered trips.
WITH t AS (
  SELECT CAST(CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END AS DOUBLE) AS x, CAST(CASE WHEN regexp_full_match(trim(r.duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(r.duration), '^([0-9]+)', 1) AS INTEGER) END AS DOUBLE) AS y
  FROM (SELECT DISTINCT * FROM runner_orders) r
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
)
SELECT COUNT(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2
FROM t WHERE x IS NOT NULL AND y IS NOT NULL
