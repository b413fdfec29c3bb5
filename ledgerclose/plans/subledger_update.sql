-- What each of four yearly loads adds to the open items, removes and leaves open.
WITH loads AS (
    SELECT make_date(year, 3, 31) AS cutoff, lag(cutoff) OVER (ORDER BY year) AS previous
    FROM range(2024, 2028) AS years(year)
), items AS (
    SELECT *, if(cleared_on IS NULL, NULL, greatest(cleared_on, posting_date)) AS leaves_on,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM subledger_items
)
SELECT cutoff, company, party_type,
    count(*) FILTER (previous IS NULL OR posting_date > previous) AS added,
    count(*) FILTER (leaves_on <= cutoff AND (previous IS NULL OR leaves_on > previous)) AS removed,
    count(*) FILTER (leaves_on IS NULL OR leaves_on > cutoff) AS open_items,
    sum(if(leaves_on <= cutoff, 0, amount))::DECIMAL(28, 2) AS open_amount
FROM items
JOIN loads ON posting_date <= cutoff
GROUP BY ALL
