-- Sellers' invoices against buyers' documents by cleaned reference.
SELECT if(doc_type = 'DR', company, partner) AS seller,
    if(doc_type = 'DR', partner, company) AS buyer,
    upper(regexp_replace(coalesce(external_ref, ''), '[^A-Za-z0-9]', '', 'g')) AS clean_ref,
    doc_currency,
    count(DISTINCT (document, fiscal_year)) FILTER (doc_type = 'DR') AS seller_documents,
    count(DISTINCT (document, fiscal_year)) FILTER (doc_type = 'KR') AS buyer_documents,
    coalesce(sum(doc_amount) FILTER (doc_type = 'DR'), 0)::DECIMAL(28, 2) AS seller_amount,
    coalesce(sum(doc_amount) FILTER (doc_type = 'KR'), 0)::DECIMAL(28, 2) AS buyer_amount,
    CASE
        WHEN clean_ref = '' THEN 'no_reference'
        WHEN buyer_documents = 0 THEN 'seller_only'
        WHEN seller_documents = 0 THEN 'buyer_only'
        WHEN seller_documents + buyer_documents > 2 THEN 'duplicate'
        WHEN seller_amount <> buyer_amount THEN 'different'
        ELSE 'matched'
    END AS status
FROM (SELECT DISTINCT * FROM journal_lines)
JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
WHERE side = 'S' AND partner <> '' AND doc_type IN ('DR', 'KR')
GROUP BY seller, buyer, clean_ref, doc_currency
