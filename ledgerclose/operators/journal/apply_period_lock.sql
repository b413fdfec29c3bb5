-- Whether each document was entered before its period was locked.
WITH documents AS (
    SELECT DISTINCT *,
        if(month(posting_date) = 3 AND special_period BETWEEN 13 AND 16,
            special_period, ((month(posting_date) + 8) % 12 + 1)::INT) AS period
    FROM journal_headers
), looked_up AS (
    SELECT documents.*,
        list_filter(period_control, lambda e: e.fiscal_year = fiscal_year AND e.period = period)[1]
            AS entry
    FROM documents
    LEFT JOIN companies USING (company)
)
SELECT company, document, fiscal_year, period,
    CASE
        WHEN entry IS NULL THEN 'no_period'
        WHEN entered_at >= entry.locked_at THEN 'locked'
        ELSE 'accepted'
    END AS status,
    if(status = 'locked', entered_at::DATE - entry.locked_at::DATE, NULL)::INT AS days_after_lock
FROM looked_up
