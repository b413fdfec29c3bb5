-- The lines of 2025 per currency and account, less those between companies of that currency.
WITH lines AS (
    SELECT own.company, own.currency, account,
        other.currency = own.currency AND other.company <> own.company AS is_internal,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN companies AS own USING (company)
    LEFT JOIN companies AS other ON other.company = partner
    WHERE fiscal_year = 2025
)
SELECT currency, account, count(DISTINCT company) AS company_count,
    sum(amount)::DECIMAL(28, 2) AS combined,
    sum(if(is_internal, -amount, 0))::DECIMAL(28, 2) AS eliminations,
    sum(if(is_internal, 0, amount))::DECIMAL(28, 2) AS consolidated
FROM lines
GROUP BY ALL
