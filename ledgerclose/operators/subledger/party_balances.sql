-- Every customer's and supplier's balance on 2026-03-31.
SELECT company, items.party_type, party, party_name,
    coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit,
    coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2) AS net_balance,
    count(*) FILTER (cleared_on IS NULL OR cleared_on > DATE '2026-03-31') AS open_items
FROM subledger_items AS items
LEFT JOIN parties USING (party)
WHERE posting_date <= DATE '2026-03-31'
GROUP BY ALL
