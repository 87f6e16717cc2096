-- Rows per monthly batch of start_date, the NULL-date rows as one batch.
SELECT CAST(date_trunc('month', start_date) AS DATE) AS batch_month, COUNT(*) AS rows_appended
FROM subscriptions
GROUP BY 1
