WITH visits AS (
    SELECT DISTINCT user_id, occurred_at::DATE AS day FROM newest_events
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM visits
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM days LEFT JOIN visits ON day BETWEEN event_date - 27 AND event_date
GROUP BY ALL
