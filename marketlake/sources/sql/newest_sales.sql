SELECT DISTINCT ON (transaction_id)
       transaction_id, listing_id, seller_id, buyer_id,
       amount_eur::DECIMAL(10, 2) AS amount_eur, fee_eur::DECIMAL(10, 2) AS fee_eur,
       payment_method, created_at::TIMESTAMP AS created_at, load_id
FROM transaction_feed
ORDER BY transaction_id, load_id DESC
