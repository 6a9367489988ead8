SELECT DISTINCT ON (user_id)
       user_id, username, city, province, kyc_verified,
       created_at::TIMESTAMP AS created_at, updated_at::TIMESTAMP AS updated_at, load_id
FROM user_feed
ORDER BY user_id, updated_at DESC, load_id DESC
