-- Parties connected by shared identifiers, found by following every link.
WITH RECURSIVE identifiers AS (
    SELECT party, kind, upper(regexp_replace(raw, '[^A-Za-z0-9]', '', 'g')) AS identifier
    FROM (UNPIVOT parties ON tax_number, bank_account INTO NAME kind VALUE raw)
    WHERE identifier <> ''
), links AS (
    SELECT DISTINCT one.party, other.party AS linked
    FROM identifiers AS one
    JOIN identifiers AS other USING (kind, identifier)
), reached AS (
    SELECT party, linked FROM links
    UNION
    SELECT reached.party, links.linked FROM reached JOIN links ON links.party = reached.linked
), open_items AS (
    SELECT party AS linked, count(*) AS items
        FROM subledger_items WHERE cleared_on IS NULL GROUP BY 1
)
SELECT party, min(linked) AS group_party, count(*) AS group_size,
    coalesce(sum(items), 0)::BIGINT AS group_open_items
FROM reached
LEFT JOIN open_items USING (linked)
GROUP BY party
HAVING group_size > 1
