-- Gains and losses on the foreign-currency items open on 2026-03-31.
WITH latest AS (
    SELECT * FROM exchange_rates
    WHERE rate_date <= DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY rate_date DESC) = 1
)
SELECT item_id, company, doc_currency,
    coalesce(CASE WHEN side = 'S' THEN doc_amount ELSE -doc_amount END, 0) AS foreign_amount,
    coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS booked,
    rate_date, rate,
    round(foreign_amount::DECIMAL(20, 2) * rate, 2)::DECIMAL(28, 2) AS revalued,
    (revalued - booked)::DECIMAL(28, 2) AS gain_loss,
    rate IS NULL AS rate_missing
FROM subledger_items
JOIN companies USING (company)
LEFT JOIN latest ON from_currency = doc_currency AND to_currency = currency
WHERE posting_date <= DATE '2026-03-31'
    AND (cleared_on IS NULL OR cleared_on > DATE '2026-03-31')
    AND doc_currency <> currency
