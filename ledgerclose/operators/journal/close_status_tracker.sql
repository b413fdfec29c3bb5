-- The lock state and document counts of every period that has documents.
WITH headers AS (
    SELECT DISTINCT *,
        if(month(posting_date) = 3 AND special_period BETWEEN 13 AND 16,
            special_period, ((month(posting_date) + 8) % 12 + 1)::INT) AS period
    FROM journal_headers
), imbalances AS (
    SELECT company, document, fiscal_year,
        sum(coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)) AS imbalance
    FROM (SELECT DISTINCT * FROM journal_lines)
    GROUP BY ALL
), looked_up AS (
    SELECT headers.*, imbalance,
        list_filter(period_control, lambda e: e.fiscal_year = fiscal_year AND e.period = period)[1]
            AS entry
    FROM headers
    LEFT JOIN imbalances USING (company, document, fiscal_year)
    LEFT JOIN companies USING (company)
)
SELECT company, fiscal_year, period,
    CASE
        WHEN entry IS NULL THEN 'no_period'
        WHEN entry.locked_at IS NULL THEN 'open'
        ELSE 'locked'
    END AS status,
    count(*) AS documents,
    count(*) FILTER (imbalance <> 0) AS unbalanced_documents,
    count(*) FILTER (entered_at >= entry.locked_at) AS late_documents,
    max(entered_at)::DATE AS last_entry_date
FROM looked_up
GROUP BY ALL
