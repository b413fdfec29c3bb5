-- Each company's twenty customers with the most overdue on 2026-03-31.
WITH overdue AS (
    SELECT company, party, min(due_date) AS oldest_due_date,
        sum(coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)) AS amount
    FROM subledger_items
    WHERE party_type = 'D' AND posting_date <= DATE '2026-03-31'
        AND (cleared_on IS NULL OR cleared_on > DATE '2026-03-31')
        AND (due_date IS NULL OR due_date < DATE '2026-03-31')
    GROUP BY company, party
    HAVING amount > 0
)
SELECT company,
    (row_number() OVER (PARTITION BY company ORDER BY amount DESC, party))::INT AS overdue_rank,
    party, party_name,
    amount::DECIMAL(28, 2) AS overdue_amount,
    amount::DOUBLE / (sum(amount) OVER (PARTITION BY company))::DOUBLE AS share,
    oldest_due_date
FROM overdue
LEFT JOIN parties USING (party)
QUALIFY overdue_rank <= 20
