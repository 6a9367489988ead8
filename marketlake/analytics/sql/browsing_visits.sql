WITH marked AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS pause
    FROM newest_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY occurred_at) AS visit_no
    FROM marked
)
SELECT user_id, visit_no, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type IN ('message', 'bid')) AS contacts
FROM numbered
GROUP BY ALL
