-- Runner sign-ups per Monday-based week labelled by its Friday.
SELECT CAST(date_trunc('week', registration_date) AS DATE) + 4 AS week_period, COUNT(*) AS runner_count
FROM runners
GROUP BY 1
