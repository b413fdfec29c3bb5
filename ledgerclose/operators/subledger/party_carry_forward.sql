-- Each party account's opening, movement and closing in every year that the items know.
WITH items AS (
    SELECT company, party_type, party, fiscal_year AS item_year,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM subledger_items
)
SELECT company, party_type, party, fiscal_year,
    coalesce(sum(amount) FILTER (item_year < fiscal_year), 0)::DECIMAL(28, 2) AS opening,
    coalesce(sum(amount) FILTER (item_year = fiscal_year), 0)::DECIMAL(28, 2) AS movement,
    sum(amount)::DECIMAL(28, 2) AS closing,
    count(*) FILTER (item_year = fiscal_year) AS item_count
FROM items
JOIN (SELECT DISTINCT fiscal_year FROM subledger_items) ON item_year <= fiscal_year
GROUP BY company, party_type, party, fiscal_year
HAVING item_count > 0 OR opening <> 0
