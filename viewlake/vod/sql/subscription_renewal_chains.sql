WITH RECURSIVE chains AS (
    SELECT id, id AS first_id, 1 AS term_no, coalesce(amount, 0)::DECIMAL(20, 2) AS paid_to_date,
           previous_id IS NOT NULL AS is_broken
    FROM vod_user_subscriptions
    WHERE previous_id IS NULL OR previous_id NOT IN (SELECT id FROM vod_user_subscriptions)
    UNION ALL
    SELECT t.id, c.first_id, c.term_no + 1, (c.paid_to_date + coalesce(t.amount, 0))::DECIMAL(20, 2), c.is_broken
    FROM chains c JOIN vod_user_subscriptions t ON t.previous_id = c.id
)
SELECT id, first_id, term_no, paid_to_date, coalesce(is_broken, true) AS is_broken
FROM vod_user_subscriptions LEFT JOIN chains USING (id)
