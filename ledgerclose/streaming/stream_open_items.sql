-- The cases that remain unsettled once all items have arrived.
SELECT company, party,
    if(party_type = 'D' AND side = 'H' OR party_type = 'K' AND side = 'S',
        coalesce(cites_item, item_id), item_id) AS case_item,
    count(*) AS item_count,
    sum(if(side = 'S', local_amount, -local_amount))::DECIMAL(28, 2) AS remaining,
    max(posting_date) AS last_posting_date
FROM subledger_items
GROUP BY company, party, case_item
HAVING remaining <> 0
