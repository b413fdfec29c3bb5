-- Row counts and control totals of fiscal 2025, taken from the source tables.
WITH datasets AS (
    SELECT 'journal_headers' AS dataset, company, fiscal_year, NULL AS amount
    FROM (SELECT DISTINCT * FROM journal_headers)
    UNION ALL SELECT 'journal_lines', company, fiscal_year, coalesce(local_amount, 0)
    FROM (SELECT DISTINCT * FROM journal_lines)
    UNION ALL SELECT 'subledger_items', company, fiscal_year, coalesce(local_amount, 0)
    FROM subledger_items
    UNION ALL SELECT 'period_balances', company, fiscal_year,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
    FROM period_balances
)
SELECT dataset, company, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS control_total
FROM datasets
WHERE fiscal_year = 2025
GROUP BY ALL
