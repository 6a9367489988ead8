WITH RECURSIVE trades AS (
    SELECT seller_id, buyer_id FROM newest_sales WHERE seller_id <> buyer_id
), links AS (
    SELECT seller_id AS one, buyer_id AS other FROM trades UNION SELECT buyer_id, seller_id FROM trades
), reached AS (
    SELECT one AS origin, one AS user_id FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON user_id = one
), members AS (
    SELECT user_id, min(origin) AS group_id, (SELECT count(*) FROM trades WHERE seller_id = user_id) AS sold
    FROM reached
    GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER same_group AS group_users, (sum(sold) OVER same_group)::BIGINT AS group_sales
FROM members
WINDOW same_group AS (PARTITION BY group_id)
