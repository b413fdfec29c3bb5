-- The purchase orders that disagree once all movements and invoices have arrived.
SELECT company, po,
    coalesce(sum(received), 0)::DECIMAL(28, 2) AS receipt_amount,
    coalesce(sum(billed), 0)::DECIMAL(28, 2) AS invoice_amount,
    (receipt_amount - invoice_amount)::DECIMAL(28, 2) AS difference,
    max(posting_date) AS last_posting_date
FROM (
    SELECT company, po, posting_date, if(side = 'S', amount, -amount) AS received, NULL AS billed
    FROM goods_movements
    UNION ALL
    SELECT company, po, posting_date, NULL, amount
    FROM (SELECT company, posting_date, unnest(invoice_lines, recursive := true)
        FROM supplier_invoices)
)
WHERE po IS NOT NULL
GROUP BY company, po
HAVING abs(difference) > 0.01
