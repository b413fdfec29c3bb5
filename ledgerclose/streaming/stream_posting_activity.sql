-- The documents entered per company and day, once all headers have arrived.
SELECT company, entered_at::DATE AS entry_day,
    count(*) AS documents,
    count(*) FILTER (last_day(posting_date) < entered_at::DATE) AS backdated_documents,
    max(entered_at::DATE - posting_date)::INT AS max_lag_days,
    count(DISTINCT entered_by) AS user_count
FROM (SELECT DISTINCT * FROM journal_headers)
GROUP BY ALL
