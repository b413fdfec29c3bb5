-- Each open item's root and chain, found by walking down from the roots.
WITH RECURSIVE traced AS (
    SELECT item_id, item_id AS root_item, 0 AS depth
    FROM subledger_items
    WHERE cites_item IS NULL OR cites_item NOT IN (SELECT item_id FROM subledger_items)
    UNION ALL
    SELECT citing.item_id, root_item, depth + 1
    FROM traced
    JOIN subledger_items AS citing ON citing.cites_item = traced.item_id
), chains AS (
    SELECT root_item, count(*) AS chain_items,
        coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2)
            AS chain_balance
    FROM traced
    JOIN subledger_items USING (item_id)
    GROUP BY root_item
)
SELECT item_id, root_item, depth, chain_items, chain_balance
FROM subledger_items
LEFT JOIN traced USING (item_id)
LEFT JOIN chains USING (root_item)
WHERE cleared_on IS NULL
