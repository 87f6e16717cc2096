-- One row per distinct delivered, rated (customer, order, runner, times, duration).
WITH t AS (
  SELECT r.order_id, r.runner_id, r.duration, CASE WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(r.pickup_time, '%Y-%m-%dT%H:%M') END AS pickup_time,
         CAST((CASE WHEN regexp_full_match(trim(r.distance), '([0-9]+(\.[0-9]+)?) *([kK][mM])?') THEN CAST(regexp_extract(trim(r.distance), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(12,2)) END) * 100 AS BIGINT) AS cm, CASE WHEN regexp_full_match(trim(r.duration), '([0-9]+) *(minutes|minute|mins)?') THEN CAST(regexp_extract(trim(r.duration), '^([0-9]+)', 1) AS INTEGER) END AS dur
  FROM runner_orders r WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
), rt AS (
  SELECT r.order_id, CAST(1 + CAST(('0x' || substr(md5('42:' || CAST(r.order_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS VARCHAR) AS rating FROM runner_orders r WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
), tr AS (
  SELECT c.customer_id, c.order_id, t.runner_id, rt.rating, c.order_time, t.pickup_time, t.duration,
         t.cm, t.dur, c.pizza_id, (t.cm IS NOT NULL AND t.dur > 0) AS ok
  FROM customer_orders c JOIN t ON c.order_id = t.order_id JOIN rt ON c.order_id = rt.order_id
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
       CAST(trunc((epoch_us(pickup_time) - epoch_us(order_time)) / 1000000) AS BIGINT) AS pickup_wait_seconds,
       duration,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE ok) > 0
                 THEN ((2 * SUM(cm) FILTER (WHERE ok) + COUNT(*) FILTER (WHERE ok) * MAX(dur))
                       // (2 * COUNT(*) FILTER (WHERE ok) * MAX(dur))) / 100.0 END AS DECIMAL(10,2)) AS avg_speed,
       COUNT(pizza_id) AS total_pizzas
FROM tr
GROUP BY customer_id, order_id, runner_id, rating, order_time, pickup_time, duration
