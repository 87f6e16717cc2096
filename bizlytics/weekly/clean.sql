-- The weekly feed with parsed day-first dates, calendar fields and segment attributes.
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
)
SELECT * FROM c
