-- Most trips under way at once per pickup day, by counting the trips that hold each moment of interest.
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
), d AS (
  SELECT CAST(s AS DATE) AS trip_date, COUNT(*) AS trips FROM t GROUP BY ALL
), m AS (
  SELECT trip_date, trips, CAST(trip_date AS TIMESTAMP) AS moment FROM d
  UNION
  SELECT d.trip_date, d.trips, t.s FROM d JOIN t ON CAST(t.s AS DATE) = d.trip_date
), n AS (
  SELECT m.trip_date, m.trips, m.moment, COUNT(t.s) AS n
  FROM m LEFT JOIN t ON t.s <= m.moment AND m.moment < t.e GROUP BY ALL
)
SELECT trip_date, trips, MAX(n) AS peak_trips, arg_min(moment, -n * 1000000000000 + epoch(moment)) AS peak_at
FROM n GROUP BY trip_date, trips
