-- The closing balances of 2025 summed over each account's subtree.
WITH RECURSIVE subtrees AS (
    SELECT chart, account AS top, account FROM accounts
    UNION
    SELECT child.chart, top, child.account
    FROM subtrees
    JOIN accounts AS child ON child.chart = subtrees.chart
        AND child.parent_account = subtrees.account
), balances AS (
    SELECT company, account,
        sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]))
            AS net
    FROM period_balances
    WHERE fiscal_year = 2025 AND record_type = '0'
    GROUP BY ALL
)
SELECT company, top AS account,
    coalesce(sum(net) FILTER (subtrees.account = top), 0)::DECIMAL(28, 2) AS own_balance,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS rolled_balance,
    count(*) AS subtree_accounts
FROM companies
JOIN subtrees USING (chart)
LEFT JOIN balances USING (company, account)
GROUP BY company, top
