-- The overlap of every open payment with every open claim of its party, both laid end to end.
WITH items AS (
    SELECT * FROM subledger_items WHERE cleared_on IS NULL AND local_amount > 0
), claims AS (
    SELECT *, sum(local_amount) OVER (
        PARTITION BY company, party_type, party ORDER BY due_date NULLS LAST, item_id) AS through
    FROM items
    WHERE party_type = 'D' AND side = 'S' OR party_type = 'K' AND side = 'H'
), payments AS (
    SELECT *, sum(local_amount) OVER (
        PARTITION BY company, party_type, party ORDER BY posting_date, item_id) AS through
    FROM items
    WHERE party_type = 'D' AND side = 'H' OR party_type = 'K' AND side = 'S'
)
SELECT company, party_type, party, p.item_id AS payment_item, c.item_id AS claim_item,
    (least(p.through, c.through) - greatest(p.through - p.local_amount, c.through - c.local_amount)
    )::DECIMAL(18, 2) AS allocated,
    (c.through - least(p.through, c.through))::DECIMAL(18, 2) AS claim_left
FROM payments AS p
JOIN claims AS c USING (company, party_type, party)
WHERE p.through > c.through - c.local_amount AND c.through > p.through - p.local_amount
