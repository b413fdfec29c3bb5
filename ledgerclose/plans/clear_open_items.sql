-- Each open claim against the open payments that cite it.
WITH open_items AS (
    SELECT * FROM subledger_items WHERE cleared_on IS NULL
), claims AS (
    SELECT claim.item_id, claim.company, claim.party,
        count(payment.item_id) AS payments,
        coalesce(sum(payment.local_amount), 0)::DECIMAL(28, 2) AS paid,
        (coalesce(claim.local_amount, 0) - paid)::DECIMAL(28, 2) AS difference,
        max(payment.posting_date) AS last_paid_on
    FROM open_items AS claim
    LEFT JOIN (
        FROM open_items WHERE party_type = 'D' AND side = 'H' OR party_type = 'K' AND side = 'S'
    ) AS payment ON payment.cites_item = claim.item_id
    WHERE claim.party_type = 'D' AND claim.side = 'S' OR claim.party_type = 'K' AND claim.side = 'H'
    GROUP BY claim.item_id, claim.company, claim.party, claim.local_amount
)
SELECT item_id, company, party, payments, paid,
    CASE
        WHEN payments = 0 THEN 'unpaid'
        WHEN abs(difference) <= coalesce(payment_tolerance, 0) THEN 'cleared'
        WHEN difference < 0 THEN 'overpaid'
        ELSE 'partial'
    END AS status,
    if(status = 'cleared', difference, 0) AS written_off,
    if(status = 'cleared', 0, difference) AS remainder,
    if(status = 'cleared', last_paid_on, NULL) AS clearing_date
FROM claims
LEFT JOIN companies USING (company)
