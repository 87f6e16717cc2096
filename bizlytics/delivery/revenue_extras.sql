-- Base price plus 1 per extra piece over delivered pairs.
WITH p AS (
  SELECT CASE WHEN n.pizza_id IS NOT NULL THEN CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END END AS base,
         CASE WHEN (c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')) THEN list_filter(list_transform(string_split(c.extras, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL) ELSE []::VARCHAR[] END AS xs
  FROM customer_orders c
  LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
  JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
)
SELECT CAST(SUM(COALESCE(base, 0) + len(xs)) AS BIGINT) AS total_revenue FROM p
