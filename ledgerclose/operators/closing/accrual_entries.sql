-- The balanced instalments that spread each line over its service period.
WITH spread AS (
    SELECT *,
        (if(side = 'S', local_amount, -local_amount)::DECIMAL(28, 2) * 100)::BIGINT AS cents,
        unnest(range(service_months + 1))::INT AS instalment
    FROM (SELECT DISTINCT * FROM journal_lines)
    WHERE service_start IS NOT NULL AND local_amount IS NOT NULL AND service_months BETWEEN 1
        AND 1200
), instalments AS (
    SELECT *,
        if(instalment = 0, service_start, last_day(service_start + to_months(instalment - 1)))
            AS entry_date,
        CASE
            WHEN instalment = 0 THEN -cents
            WHEN instalment < service_months THEN cents // service_months
            ELSE cents // service_months + cents % service_months
        END * 0.01 AS charge
    FROM spread
)
SELECT company, document, fiscal_year, line_no, instalment, leg, entry_date,
    if(leg = 'charge', account, '158010') AS account,
    if(leg = 'charge', charge, -charge)::DECIMAL(18, 2) AS amount
FROM instalments, (VALUES ('charge'), ('offset')) AS legs(leg)
