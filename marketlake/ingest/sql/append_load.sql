SELECT transaction_id, listing_id, seller_id, buyer_id, amount_eur, fee_eur, payment_method, created_at, updated_at, load_id
FROM transaction_feed
UNION ALL
SELECT own_id, item ->> 'listing_id', item ->> 'seller_id', item ->> 'buyer_id',
       (item ->> 'amount_eur')::DOUBLE, (item ->> 'fee_eur')::DOUBLE,
       item ->> 'payment_method', item ->> 'created_at', cursor_text, load_id
FROM offered_records
WHERE feed = 'transactions' AND cursor_at > watermark - INTERVAL 6 HOUR
