SELECT metric_view, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS value
FROM (
    SELECT 'sales' AS metric_view, MAP {
        'gmv_eur': sum(amount_eur)::DOUBLE, 'fee_revenue_eur': sum(fee_eur), 'sales_count': count(*),
        'avg_sale_price': avg(amount_eur), 'avg_hours_to_sell': avg(hours_to_sell),
        'median_hours_to_sell': median(hours_to_sell)
    } AS figures FROM enriched_sales
    UNION ALL
    SELECT 'listings', MAP {
        'listing_count': count(*), 'active_listings': count(*) FILTER (status = 'active'),
        'sold_listings': count(*) FILTER (is_sold), 'conversion_pct': avg(if(is_sold, 100, 0)),
        'avg_asking_price': avg(current_price_eur), 'avg_hours_on_market': avg(hours_on_market)
    } FROM described_listings
    UNION ALL
    SELECT 'engagement', MAP {
        'event_count': count(*), 'unique_users': count(DISTINCT user_id), 'unique_listings': count(DISTINCT listing_id),
        'bids': count(*) FILTER (event_type = 'bid'), 'messages': count(*) FILTER (event_type = 'message')
    } FROM newest_events
)
