WITH early_loads AS (
    SELECT load_id FROM utc_runs WHERE started_at <= TIMESTAMP '2026-09-26'
), early_listings AS (
    SELECT DISTINCT ON (listing_id) *
    FROM typed_listing_rows SEMI JOIN early_loads USING (load_id)
    ORDER BY listing_id, updated_at DESC, load_id DESC
), early_sales AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM transaction_feed SEMI JOIN early_loads USING (load_id)
    ORDER BY transaction_id, load_id DESC
)
SELECT fact.*,
       CASE WHEN s.transaction_id IS NULL THEN 'inserted'
            WHEN (fact.listing_id, fact.seller_id, fact.buyer_id, fact.amount_eur, fact.fee_eur, fact.payment_method,
                  fact.sold_at, fact.category, fact.subcategory, fact.brand, fact.city, fact.hours_to_sell)
                 IS DISTINCT FROM
                 (s.listing_id, s.seller_id, s.buyer_id, s.amount_eur::DECIMAL(10, 2), s.fee_eur::DECIMAL(10, 2),
                  s.payment_method, s.created_at::TIMESTAMP, l.category, l.subcategory, l.brand, l.city,
                  date_sub('hour', l.created_at, s.created_at::TIMESTAMP)) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM enriched_sales fact
LEFT JOIN early_sales s ON fact.transaction_id = s.transaction_id
LEFT JOIN early_listings l ON s.listing_id = l.listing_id
