-- The uncleared supplier items, aged on 2026-03-31.
SELECT item_id, company, party AS supplier, party_name AS supplier_name, document,
    posting_date, due_date, doc_amount, doc_currency, local_amount,
    (DATE '2026-03-31' - due_date)::INT AS days_overdue,
    CASE
        WHEN days_overdue IS NULL OR days_overdue > 90 THEN 'Over 90 Days'
        WHEN days_overdue > 60 THEN '61-90 Days'
        WHEN days_overdue > 30 THEN '31-60 Days'
        WHEN days_overdue > 0 THEN '1-30 Days'
        ELSE 'Not Due'
    END AS aging_bucket
FROM subledger_items AS items
JOIN parties USING (party)
WHERE items.party_type = 'K' AND cleared_on IS NULL
