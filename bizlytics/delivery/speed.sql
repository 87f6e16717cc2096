-- Largest km per minute per delivered (runner, order), rounded half up to 2 places.
WITH t AS (
  SELECT r.runner_id, r.order_id, CAST((CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END) * 100 AS BIGINT) AS cm, CASE WHEN regexp_full_match(trim(r.duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(r.duration), '^([0-9]+)', 1) AS INTEGER) END AS dur
  FROM runner_orders r
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
)
SELECT runner_id, order_id,
       CAST(MAX(CASE WHEN dur > 0 AND cm IS NOT NULL THEN ((2 * cm + dur) // (2 * dur)) / 100.0 END) AS DECIMAL(10,2)) AS speed
FROM t
GROUP BY runner_id, order_id
