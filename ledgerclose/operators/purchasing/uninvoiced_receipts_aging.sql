-- The part of each day's delivery that is neither invoiced nor returned on 2026-03-31.
WITH deliveries AS (
    SELECT company, po, po_line, posting_date AS receipt_date,
        sum(quantity) AS received, coalesce(sum(amount), 0) AS worth,
        sum(sum(quantity)) OVER (PARTITION BY company, po, po_line ORDER BY posting_date) AS through
    FROM goods_movements
    WHERE side = 'S' AND quantity > 0 AND posting_date <= DATE '2026-03-31'
        AND po IS NOT NULL AND po_line IS NOT NULL
    GROUP BY company, po, po_line, posting_date
), cover AS (
    SELECT company, po, po_line, sum(quantity) AS covered
    FROM (
        SELECT company, posting_date, unnest(invoice_lines, recursive := true)
            FROM supplier_invoices
        UNION ALL BY NAME
        SELECT * FROM goods_movements WHERE side = 'H'
    )
    WHERE posting_date <= DATE '2026-03-31'
    GROUP BY ALL
), remaining AS (
    SELECT *, least(received, through - greatest(coalesce(covered, 0), 0)) AS unbilled,
        (abs(worth) * 100)::HUGEINT * (unbilled * 1000)::HUGEINT AS numerator,
        (received * 1000)::HUGEINT AS denominator
    FROM deliveries
    LEFT JOIN cover USING (company, po, po_line)
)
SELECT company, po, po_line, receipt_date,
    received::DECIMAL(28, 3) AS received_quantity,
    unbilled::DECIMAL(28, 3) AS open_quantity,
    ((numerator // denominator + (numerator % denominator * 2 >= denominator)::INT)::DECIMAL(30, 0)
        * if(worth < 0, -0.01, 0.01))::DECIMAL(28, 2) AS open_amount,
    (DATE '2026-03-31' - receipt_date)::INT AS age_days
FROM remaining
WHERE unbilled > 0
