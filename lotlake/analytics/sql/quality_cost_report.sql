-- uses: shared_clean
SELECT site_id, date_trunc('month', event_time)::DATE AS event_month, event_type,
    count(*) AS event_count,
    count(*) FILTER (isfinite(amount) IS NOT TRUE) AS unpriced_count,
    round(sum(greatest(money, 0)), 2)::DOUBLE + sum(greatest(huge, 0)) AS charged,
    round(sum(greatest(-money, 0)), 2)::DOUBLE + sum(greatest(-huge, 0)) AS credited,
    round(sum(money), 2)::DOUBLE + sum(huge) AS net_cost
FROM (
    SELECT *, if(abs(amount) < 1e15, amount, 0)::VARCHAR::DECIMAL(38, 10) AS money,
        if(abs(amount) >= 1e15 AND isfinite(amount), amount, 0) AS huge
    FROM event_fact
)
WHERE event_type IN ('DEV', 'OOS', 'HOLD', 'REJECT')
GROUP BY ALL
