-- The aging of all items at each month end of fiscal 2025.
WITH month_ends AS (
    SELECT last_day(DATE '2025-04-01' + to_months(range::INT)) AS month_end FROM range(12)
)
SELECT month_end, company, party_type,
    CASE
        WHEN due_date IS NULL OR month_end - due_date > 90 THEN 'Over 90 Days'
        WHEN month_end - due_date > 60 THEN '61-90 Days'
        WHEN month_end - due_date > 30 THEN '31-60 Days'
        WHEN month_end > due_date THEN '1-30 Days'
        ELSE 'Not Due'
    END AS aging_bucket,
    count(*) AS item_count,
    count(DISTINCT party) AS party_count,
    sum(coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0))::DECIMAL(28, 2)
        AS amount
FROM subledger_items
JOIN month_ends ON posting_date <= month_end AND (cleared_on IS NULL OR cleared_on > month_end)
GROUP BY ALL
