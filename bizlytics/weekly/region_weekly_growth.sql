-- Weekly sales per region and platform against the week 7 days and 364 days earlier.
WITH w AS (
  SELECT *,
         CASE WHEN regexp_matches(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$') THEN
           CAST(try_strptime(printf('%04d-%02d-%02d',
                  CASE WHEN CAST(regexp_extract(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$', 3) AS INTEGER) < 70
                       THEN 2000 + CAST(regexp_extract(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$', 3) AS INTEGER)
                       ELSE 1900 + CAST(regexp_extract(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$', 3) AS INTEGER) END,
                  CAST(regexp_extract(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$', 2) AS INTEGER),
                  CAST(regexp_extract(week_date, '^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE)
         END AS wd
  FROM weekly_sales
), c AS (
  SELECT wd AS week_date,
         CAST(weekofyear(wd) AS INTEGER) AS week_num,
         CAST(month(wd) AS INTEGER) AS month_num,
         CAST(year(wd) AS INTEGER) AS calendar_year,
         region, platform,
         CASE WHEN segment = 'null' THEN 'Unknown' ELSE segment END AS segment,
         CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
              WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'Unknown' END AS age_band,
         CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'Unknown' END AS demographic,
         customer_type, transactions, sales,
         CAST(CASE WHEN transactions IS NULL OR sales IS NULL OR transactions = 0 THEN NULL
                   WHEN (sales >= 0) = (transactions > 0) THEN abs(sales) // abs(transactions)
                   ELSE -(abs(sales) // abs(transactions)) END AS DECIMAL(20,2)) AS avg_transactions
  FROM w
), g AS (
  SELECT region, platform, week_date, CAST(SUM(sales) AS BIGINT) AS sales
  FROM c WHERE week_date IS NOT NULL GROUP BY region, platform, week_date
), j AS (
  SELECT g.region, g.platform, g.week_date, g.sales, w.sales AS prev_week_sales, y.sales AS prev_year_sales
  FROM g
  LEFT JOIN g AS w ON w.region IS NOT DISTINCT FROM g.region AND w.platform IS NOT DISTINCT FROM g.platform
                  AND w.week_date = g.week_date - 7
  LEFT JOIN g AS y ON y.region IS NOT DISTINCT FROM g.region AND y.platform IS NOT DISTINCT FROM g.platform
                  AND y.week_date = g.week_date - 364
)
SELECT region, platform, week_date, sales,
       prev_week_sales,
       CAST(CASE WHEN prev_week_sales IS NULL OR prev_week_sales = 0 OR sales IS NULL THEN NULL
                 WHEN (sales - prev_week_sales >= 0) = (prev_week_sales > 0)
                   THEN (abs(20000 * (sales - prev_week_sales)) + abs(prev_week_sales)) // (2 * abs(prev_week_sales))
                 ELSE -((abs(20000 * (sales - prev_week_sales)) + abs(prev_week_sales)) // (2 * abs(prev_week_sales))) END
            / 100.0 AS DECIMAL(20,2)) AS wow_growth_percent,
       prev_year_sales,
       CAST(CASE WHEN prev_year_sales IS NULL OR prev_year_sales = 0 OR sales IS NULL THEN NULL
                 WHEN (sales - prev_year_sales >= 0) = (prev_year_sales > 0)
                   THEN (abs(20000 * (sales - prev_year_sales)) + abs(prev_year_sales)) // (2 * abs(prev_year_sales))
                 ELSE -((abs(20000 * (sales - prev_year_sales)) + abs(prev_year_sales)) // (2 * abs(prev_year_sales))) END
            / 100.0 AS DECIMAL(20,2)) AS yoy_growth_percent
FROM j
