-- Receipts paired with the invoice lines of their order line, where the amounts differ.
WITH billed AS (
    SELECT company, invoice, posting_date, unnest(invoice_lines, recursive := true)
    FROM supplier_invoices
)
SELECT company, po, po_line, movement_doc,
    received.posting_date AS receipt_date,
    received.quantity AS receipt_quantity,
    received.amount AS receipt_amount,
    invoice,
    billed.posting_date AS invoice_date,
    billed.quantity AS invoice_quantity,
    billed.amount AS invoice_amount,
    (receipt_amount::DECIMAL(28, 2) - coalesce(invoice_amount, 0))::DECIMAL(28, 2) AS difference
FROM goods_movements AS received
LEFT JOIN billed USING (company, po, po_line)
WHERE side = 'S' AND abs(difference) > 0.01
