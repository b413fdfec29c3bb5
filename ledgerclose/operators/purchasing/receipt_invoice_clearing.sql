-- Net receipts against net invoices per order line on 2026-03-31.
WITH received AS (
    SELECT company, po, po_line,
        coalesce(sum(if(side = 'S', quantity, -quantity)), 0) AS quantity,
        coalesce(sum(if(side = 'S', amount, -amount)), 0) AS amount
    FROM goods_movements
    WHERE posting_date <= DATE '2026-03-31'
    GROUP BY ALL
), billed AS (
    SELECT company, po, po_line,
        coalesce(sum(quantity), 0) AS quantity, coalesce(sum(amount), 0) AS amount
    FROM (SELECT company, posting_date, unnest(invoice_lines, recursive := true)
        FROM supplier_invoices)
    WHERE posting_date <= DATE '2026-03-31'
    GROUP BY ALL
)
SELECT company, po, po_line,
    coalesce(received.quantity, 0)::DECIMAL(28, 3) AS receipt_quantity,
    coalesce(received.amount, 0)::DECIMAL(28, 2) AS receipt_amount,
    coalesce(billed.quantity, 0)::DECIMAL(28, 3) AS invoice_quantity,
    coalesce(billed.amount, 0)::DECIMAL(28, 2) AS invoice_amount,
    (receipt_amount - invoice_amount)::DECIMAL(28, 2) AS amount_to_clear,
    CASE
        WHEN billed.amount IS NULL THEN 'receipt_only'
        WHEN received.amount IS NULL THEN 'invoice_only'
        WHEN abs(amount_to_clear) <= 0.01 THEN 'matched'
        ELSE 'different'
    END AS status
FROM received
FULL JOIN billed USING (company, po, po_line)
WHERE po IS NOT NULL AND po_line IS NOT NULL
