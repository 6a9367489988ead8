WITH members AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM newest_users
)
SELECT cohort_week, ((occurred_at::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_size AS retention_pct
FROM members JOIN newest_events USING (user_id)
WHERE occurred_at >= cohort_week
GROUP BY 1, 2, 3
