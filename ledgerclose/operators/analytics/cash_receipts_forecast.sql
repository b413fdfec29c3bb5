-- The invoices open on 2026-03-31 by the week of their due date plus the median delay.
WITH invoices AS (
    SELECT * FROM subledger_items
    WHERE party_type = 'D' AND side = 'S' AND cites_item IS NULL AND due_date IS NOT NULL
), history AS (
    SELECT party, (cleared_on - due_date)::INT AS delay
    FROM invoices
    WHERE cleared_on <= DATE '2026-03-31'
), medians AS (
    SELECT party, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median, count(*) AS paid
    FROM history
    GROUP BY ROLLUP (party)
), expected AS (
    SELECT company, local_amount,
        due_date + coalesce(median, (SELECT median FROM medians WHERE party IS NULL), 0) AS day
    FROM invoices
    LEFT JOIN (FROM medians WHERE paid >= 5) USING (party)
    WHERE posting_date <= DATE '2026-03-31'
        AND (cleared_on IS NULL OR cleared_on > DATE '2026-03-31')
)
SELECT company, if(day > DATE '2026-03-31', date_trunc('week', day)::DATE, NULL) AS week_start,
    count(*) AS invoice_count, coalesce(sum(local_amount), 0)::DECIMAL(28, 2) AS expected_amount
FROM expected
GROUP BY ALL
