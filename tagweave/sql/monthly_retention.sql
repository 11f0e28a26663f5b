WITH created AS (
  SELECT user_id, created_at, date_trunc('month', created_at)::DATE AS cohort FROM accounts
)
SELECT cohort, date_diff('month', cohort, date_trunc('month', ts))::INT AS months_since, any_value(size),
       count(DISTINCT user_id), count(DISTINCT user_id) / any_value(size)
FROM created JOIN activity_log USING (user_id)
JOIN (SELECT cohort, count(*) AS size FROM created GROUP BY cohort) USING (cohort)
WHERE ts >= created_at GROUP BY 1, 2
