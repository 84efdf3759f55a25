WITH periods AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, event_ts) AS period,
        count(*) AS requests,
        avg(is_error::INT) AS rate
    FROM {{valid_events}}
    GROUP BY ALL
), leads AS (
    SELECT service FROM periods GROUP BY service ORDER BY sum(requests) DESC, service LIMIT 10
)
SELECT a.service AS lead_service, b.service,
    count(*) AS shared_periods,
    CASE
        WHEN count(DISTINCT a.rate) = 1 OR count(DISTINCT b.rate) = 1 THEN NULL
        WHEN abs(corr(a.rate, b.rate)) <= 1e-9 THEN 0
        ELSE corr(a.rate, b.rate)
    END AS correlation
FROM periods AS a JOIN periods AS b ON a.period = b.period AND a.service <> b.service
WHERE a.service IN (SELECT service FROM leads) AND a.rate IS NOT NULL AND b.rate IS NOT NULL
GROUP BY a.service, b.service
HAVING count(*) >= 5
