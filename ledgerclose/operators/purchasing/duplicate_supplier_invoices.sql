-- Invoices that repeat an earlier one in company, supplier, cleaned reference and amount.
SELECT invoice, fiscal_year, company, party, clean_ref, amount,
    first_value(invoice) OVER alike AS original_invoice,
    first_value(fiscal_year) OVER alike AS original_year,
    (posting_date - first_value(posting_date) OVER alike)::INT AS days_apart
FROM (
    SELECT *, upper(regexp_replace(external_ref, '[^A-Za-z0-9]', '', 'g')) AS clean_ref,
        list_sum(list_transform(invoice_lines, lambda line: line.amount))::DECIMAL(28, 2) AS amount
    FROM supplier_invoices
)
WHERE party IS NOT NULL AND clean_ref <> '' AND amount <> 0
WINDOW alike AS (
    PARTITION BY company, party, clean_ref, amount ORDER BY posting_date, fiscal_year, invoice)
QUALIFY row_number() OVER alike > 1
