-- Deduplicated ids are unique and never null, so only the other assertions can fail.
WITH listings AS (
    SELECT count(*) AS size,
           (count(*) > count(status))::INT + (count(*) > count(price_eur))::INT + (count(*) > count(seller_id))::INT
           + (count(*) FILTER (status NOT IN ('active', 'sold', 'removed')) > 0)::INT
           + (count(seller_id) FILTER (seller_id NOT IN (SELECT user_id FROM user_feed)) > 0)::INT AS failing
    FROM newest_listings
), sales AS (
    SELECT count(*) AS size, (count(*) > count(listing_id))::INT + (count(*) > count(amount_eur))::INT AS failing,
           (count(listing_id) FILTER (listing_id NOT IN (SELECT listing_id FROM listing_feed)) > 0)::INT AS orphaned
    FROM newest_sales
), actions AS (
    SELECT count(*) AS size, (count(*) > count(event_type))::INT AS untyped,
           (count(*) FILTER (event_type NOT IN ('view', 'favorite', 'message', 'bid')) > 0)::INT AS failing
    FROM newest_events
), people AS (
    SELECT count(*) AS size FROM newest_users
), models (model, upstream_failing, failing, size) AS (
    SELECT 'listings_current', 0, failing, size FROM listings
    UNION ALL SELECT 'users', 0, 0, size FROM people
    UNION ALL SELECT 'transactions', 0, failing, size FROM sales
    UNION ALL SELECT 'events', 0, failing, size FROM actions
    UNION ALL SELECT 'dim_listings', failing, 0, size FROM listings
    UNION ALL SELECT 'dim_users', l.failing + s.failing, 0, p.size FROM listings l, sales s, people p
    UNION ALL SELECT 'fct_transactions', l.failing + s.failing, s.orphaned, s.size FROM listings l, sales s
    UNION ALL SELECT 'fct_events', l.failing + a.failing, a.untyped, a.size FROM listings l, actions a
)
SELECT model, CASE WHEN upstream_failing > 0 THEN 'skipped' WHEN failing > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(upstream_failing = 0, failing, NULL)::BIGINT AS failed_assertions, if(upstream_failing = 0, size, NULL) AS row_count
FROM models
