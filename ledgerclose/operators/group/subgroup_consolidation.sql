-- The lines of 2025 per owner, less those between members of the owner's subgroup.
WITH RECURSIVE members AS (
    SELECT company AS head_company, company FROM companies
    UNION
    SELECT head_company, owned.company
    FROM members
    JOIN companies AS owned ON owned.parent_company = members.company
), lines AS (
    SELECT head_company, currency, account,
        partner <> company AND list_contains(subgroup, partner) AS is_internal,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN companies USING (company)
    JOIN (SELECT *, list(company) OVER (PARTITION BY head_company) AS subgroup FROM members)
        USING (company)
    WHERE fiscal_year = 2025
)
SELECT head_company, currency, account,
    sum(amount)::DECIMAL(28, 2) AS combined,
    sum(if(is_internal, -amount, 0))::DECIMAL(28, 2) AS eliminations,
    sum(if(is_internal, 0, amount))::DECIMAL(28, 2) AS consolidated
FROM lines
GROUP BY ALL
