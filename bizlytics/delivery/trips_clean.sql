-- Distinct trip rows with parsed pickup, distance and duration; unreadable rows left out.
WITH t AS (
  SELECT DISTINCT * FROM runner_orders
), p AS (
  SELECT t.*,
         CASE WHEN NOT (pickup_time IS NULL OR pickup_time IN ('', 'null')) THEN CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%dT%H:%M') END END AS pk,
         CASE WHEN NOT (distance IS NULL OR distance IN ('', 'null')) THEN CAST(CASE WHEN regexp_full_match(trim(distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END AS DECIMAL(10,2)) END AS km,
         CASE WHEN NOT (duration IS NULL OR duration IN ('', 'null')) THEN CASE WHEN regexp_full_match(trim(duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(duration), '^([0-9]+)', 1) AS INTEGER) END END AS dm
  FROM t
)
SELECT order_id, runner_id, pk AS pickup_time, km AS distance_km, dm AS duration_min,
       CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null')) THEN NULL ELSE trim(cancellation) END AS cancellation,
       (pickup_time IS NOT NULL AND pickup_time <> 'null') AS delivered
FROM p
WHERE ((pickup_time IS NULL OR pickup_time IN ('', 'null')) OR pk IS NOT NULL)
  AND ((distance IS NULL OR distance IN ('', 'null')) OR km IS NOT NULL)
  AND ((duration IS NULL OR duration IN ('', 'null')) OR dm IS NOT NULL)
