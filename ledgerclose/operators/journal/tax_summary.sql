-- Input and output tax per company and period, rounded line by line.
WITH codes(tax_code, is_input, rate) AS (
    VALUES ('V0', true, 0.00), ('V5', true, 0.05), ('V1', true, 0.18),
        ('A0', false, 0.00), ('A5', false, 0.05), ('A1', false, 0.18)
), taxed AS (
    SELECT company, fiscal_year, ((month(posting_date) + 8) % 12 + 1)::INT AS period, is_input,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)::DECIMAL(28, 2)
            * if(is_input, 1, -1) AS base,
        round(base * rate, 2) AS tax
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    LEFT JOIN codes USING (tax_code)
    WHERE tax_code <> ''
)
SELECT company, fiscal_year, period,
    coalesce(sum(base) FILTER (is_input), 0)::DECIMAL(28, 2) AS input_base,
    coalesce(sum(tax) FILTER (is_input), 0)::DECIMAL(28, 2) AS input_tax,
    coalesce(sum(base) FILTER (NOT is_input), 0)::DECIMAL(28, 2) AS output_base,
    coalesce(sum(tax) FILTER (NOT is_input), 0)::DECIMAL(28, 2) AS output_tax,
    (output_tax - input_tax)::DECIMAL(28, 2) AS net_payable,
    count(*) FILTER (is_input IS NULL) AS unknown_code_lines
FROM taxed
GROUP BY company, fiscal_year, period
