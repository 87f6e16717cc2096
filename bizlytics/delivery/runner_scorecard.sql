-- One row per registered runner over distinct trip rows.
WITH reg AS (
  SELECT runner_id, MIN(registration_date) AS registration_date FROM runners GROUP BY runner_id
), t AS (
  SELECT r.*, r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' AS dl, CAST(CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END AS DOUBLE) AS km, CASE WHEN regexp_full_match(trim(r.duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(r.duration), '^([0-9]+)', 1) AS INTEGER) END AS dur,
         CAST(CAST(1 + CAST(('0x' || substr(md5('42:' || CAST(r.order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS VARCHAR) AS INTEGER) AS rating
  FROM (SELECT DISTINCT * FROM runner_orders) r
), a AS (
  SELECT runner_id, COUNT(*) AS trips, COUNT(*) FILTER (WHERE dl) AS delivered,
         AVG(km) FILTER (WHERE dl) AS avg_distance_km,
         AVG(km / dur) FILTER (WHERE dl AND dur > 0) AS avg_speed,
         AVG(rating) FILTER (WHERE dl) AS avg_rating
  FROM t GROUP BY runner_id
)
SELECT reg.runner_id, reg.registration_date, COALESCE(a.trips, 0) AS trips, COALESCE(a.delivered, 0) AS delivered,
       CASE WHEN a.trips > 0 THEN 100.0 * a.delivered / a.trips END AS success_pct,
       a.avg_distance_km, a.avg_speed, a.avg_rating
FROM reg LEFT JOIN a ON reg.runner_id = a.runner_id
