-- Per runner and order date: trips, deliveries, kilometres and minutes driven, and km per hour.
WITH d AS (
  SELECT order_id, CAST(MIN(order_time) AS DATE) AS order_date
  FROM customer_orders WHERE order_time IS NOT NULL GROUP BY order_id
), t AS (
  SELECT r.runner_id, d.order_date,
         r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' AS dl,
         CAST(CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END * 100 AS BIGINT) AS cm,
         CASE WHEN regexp_full_match(trim(r.duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(r.duration), '^([0-9]+)', 1) AS INTEGER) END AS dur
  FROM (SELECT DISTINCT * FROM runner_orders) r JOIN d ON r.order_id = d.order_id
), a AS (
  SELECT runner_id, order_date, COUNT(*) AS trips, COUNT(*) FILTER (WHERE dl) AS delivered,
         SUM(cm) FILTER (WHERE dl) AS cm, SUM(dur) FILTER (WHERE dl) AS drive_minutes,
         SUM(cm) FILTER (WHERE dl AND cm IS NOT NULL AND dur IS NOT NULL) AS cm_timed,
         SUM(dur) FILTER (WHERE dl AND cm IS NOT NULL AND dur IS NOT NULL) AS timed
  FROM t GROUP BY runner_id, order_date
)
SELECT runner_id, order_date, trips, delivered,
       CAST(cm / 100.0 AS DECIMAL(20,2)) AS km,
       CAST(drive_minutes AS BIGINT) AS drive_minutes,
       CASE WHEN timed > 0 THEN CAST((2 * 60 * cm_timed + timed) // (2 * timed) / 100.0 AS DECIMAL(20,2)) END AS avg_speed_kmh
FROM a
