SELECT id, min(id) OVER (PARTITION BY user_id, subscription_id, start_date, end_date, amount) AS original_id,
       user_id, subscription_id, start_date, end_date, amount, created_at
FROM vod_user_subscriptions
WHERE amount > 0 AND user_id IS NOT NULL AND start_date IS NOT NULL
QUALIFY id <> original_id
