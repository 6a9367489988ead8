WITH figures (models, row_count, total_eur) AS (
    SELECT ['stg_listings', 'listing_price_history'], count(*), sum(price_eur) FROM listing_versions
    UNION ALL SELECT ['listings_current', 'dim_listings'], count(*), sum(price_eur) FROM newest_listings
    UNION ALL SELECT ['stg_users', 'users', 'dim_users'], count(*), NULL FROM newest_users
    UNION ALL SELECT ['stg_transactions', 'transactions', 'fct_transactions'], count(*), sum(amount_eur) FROM newest_sales
    UNION ALL SELECT ['stg_events', 'events', 'fct_events'], count(*), NULL FROM newest_events
    UNION ALL SELECT ['stg_listings_full'], count(*), sum(price_eur) FROM newest_extract
    UNION ALL SELECT ['listings_scd2'], count(*), sum(price_eur) FROM (SELECT DISTINCT * FROM newest_extract)
)
SELECT model, if(model[:3] IN ('dim', 'fct'), 'gold', 'silver') AS layer,
       if(layer = 'gold' OR model = 'listings_scd2', 'table', 'view') AS kind,
       row_count, total_eur::DECIMAL(20, 2) AS total_eur
FROM (SELECT unnest(models) AS model, row_count, total_eur FROM figures)
