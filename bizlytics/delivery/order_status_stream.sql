-- Status of every order found among order lines or courier rows.
WITH l AS (
  SELECT order_id, MIN(order_time) AS ordered_at, COUNT(pizza_id) AS pizzas FROM customer_orders GROUP BY order_id
), r AS (
  SELECT order_id, MIN(CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_time, '%Y-%m-%dT%H:%M') END) AS picked_up_at,
         bool_or(pickup_time IS NOT NULL AND pickup_time <> 'null') AS delivered
  FROM runner_orders GROUP BY order_id
)
SELECT COALESCE(l.order_id, r.order_id) AS order_id, l.ordered_at, COALESCE(l.pizzas, 0) AS pizzas, r.picked_up_at,
       CASE WHEN l.order_id IS NULL THEN 'unknown' WHEN r.order_id IS NULL THEN 'waiting'
            WHEN r.delivered THEN 'delivered' ELSE 'cancelled' END AS status
FROM l FULL JOIN r ON l.order_id = r.order_id
