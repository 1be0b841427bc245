WITH sales AS (
    SELECT strftime(created_at, '%Y-%m') AS period, subscription_id, count(*) AS terms, count(previous_id) AS renewals,
           count(DISTINCT user_id) FILTER (amount > 0) AS payers,
           sum(greatest(amount, 0))::DECIMAL(20, 2) AS gross, sum(greatest(-amount, 0))::DECIMAL(20, 2) AS refunds,
           (gross - refunds)::DECIMAL(20, 2) AS net
    FROM vod_user_subscriptions
    WHERE created_at IS NOT NULL
    GROUP BY period, subscription_id
)
SELECT *, (sum(net) OVER (PARTITION BY subscription_id ORDER BY period))::DECIMAL(20, 2) AS net_to_date FROM sales
