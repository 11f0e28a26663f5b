SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       upper(trim(event_type)) AS event_type, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous, count(DISTINCT user_id) AS users
FROM connection_log
GROUP BY 1, 2, 3
