SELECT view_name, label, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value
FROM (
    SELECT 'mv_sales' AS view_name, category AS label, MAP {
        'gmv_eur': sum(amount_eur)::DOUBLE, 'fee_revenue_eur': sum(fee_eur), 'sales_count': count(*),
        'avg_sale_price': avg(amount_eur), 'avg_hours_to_sell': avg(hours_to_sell),
        'median_hours_to_sell': median(hours_to_sell)
    } AS figures FROM enriched_sales GROUP BY category
    UNION ALL
    SELECT 'mv_listings', category, MAP {
        'listing_count': count(*), 'active_listings': count(*) FILTER (status = 'active'),
        'sold_listings': count(*) FILTER (is_sold), 'conversion_pct': avg(if(is_sold, 100, 0)),
        'avg_asking_price': avg(current_price_eur), 'avg_hours_on_market': avg(hours_on_market)
    } FROM described_listings GROUP BY category
    UNION ALL
    SELECT 'mv_engagement', category, MAP {
        'event_count': count(*), 'unique_users': count(DISTINCT user_id), 'unique_listings': count(DISTINCT listing_id),
        'bids': count(*) FILTER (event_type = 'bid'), 'messages': count(*) FILTER (event_type = 'message')
    } FROM enriched_events GROUP BY category
    UNION ALL
    SELECT 'kpi_totals', NULL, MAP {
        'gmv_eur': sum(amount_eur)::DOUBLE, 'sales_count': count(*), 'fee_revenue_eur': sum(fee_eur),
        'median_hours_to_sell': median(hours_to_sell),
        'conversion_pct': (SELECT avg(if(is_sold, 100, 0)) FROM described_listings)
    } FROM enriched_sales
    UNION ALL
    SELECT 'gmv_per_day', sold_date::VARCHAR, MAP {'gmv_eur': sum(amount_eur)::DOUBLE, 'sales_count': count(*)}
    FROM enriched_sales GROUP BY sold_date
    UNION ALL
    SELECT 'gmv_per_category', category, MAP {'gmv_eur': sum(amount_eur)::DOUBLE, 'sales_count': count(*)}
    FROM enriched_sales GROUP BY category
    UNION ALL
    SELECT 'conversion_per_category', category, MAP {
        'conversion_pct': ((2000 * count(*) FILTER (is_sold) + count(*)) // (2 * count(*))) / 10, 'listing_count': count(*)
    } FROM described_listings GROUP BY category
    UNION ALL
    SELECT 'engagement_funnel', event_type, MAP {'event_count': count(*)} FROM newest_events GROUP BY event_type
    UNION ALL
    SELECT 'gmv_per_kyc', if(kyc_verified, 'verified', 'not verified') AS status, MAP {'gmv_eur': sum(amount_eur)::DOUBLE}
    FROM newest_sales LEFT JOIN newest_users ON seller_id = user_id GROUP BY status
)
