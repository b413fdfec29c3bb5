-- The balances and flags once all lines have arrived.
SELECT company, account, count(*) AS line_count,
    coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2) AS balance,
    balance_limit,
    coalesce(abs(balance) > balance_limit, false) AS breached
FROM (SELECT DISTINCT * FROM journal_lines)
LEFT JOIN companies USING (company)
LEFT JOIN accounts USING (chart, account)
GROUP BY company, account, balance_limit
