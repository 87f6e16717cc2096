-- Orders placed during a trip of their courier for another order, by comparing all trips of the courier.
WITH t AS (
  SELECT order_id, runner_id, pk AS s, pk + to_minutes(CAST(dm AS BIGINT)) AS e
  FROM (
    SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%dT%H:%M') END AS pk,
         CASE WHEN regexp_full_match(trim(duration), '([0-9]+) *(minutes|minute|mins)?') THEN TRY_CAST(regexp_extract(trim(duration), '^([0-9]+)', 1) AS INTEGER) END AS dm
    FROM (SELECT DISTINCT * FROM runner_orders)
  )
  WHERE pk IS NOT NULL AND dm IS NOT NULL
), p AS (
  SELECT order_id, MIN(order_time) AS placed_at FROM customer_orders GROUP BY order_id HAVING MIN(order_time) IS NOT NULL
), o AS (
  SELECT order_id, runner_id, MIN(CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%dT%H:%M') END) AS picked_up_at
  FROM runner_orders GROUP BY order_id, runner_id
)
SELECT o.order_id, o.runner_id, p.placed_at, COUNT(DISTINCT t.order_id) AS other_orders, MAX(t.e) AS free_at, o.picked_up_at
FROM o JOIN p ON o.order_id = p.order_id
JOIN t ON t.runner_id = o.runner_id AND t.order_id <> o.order_id AND t.s <= p.placed_at AND p.placed_at < t.e
GROUP BY o.order_id, o.runner_id, p.placed_at, o.picked_up_at
