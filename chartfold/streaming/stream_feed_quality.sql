SELECT
    date_trunc('hour', changed_at) AS hour_start,
    site,
    count(*) AS message_count,
    count(*) FILTER (sent_at > changed_at + INTERVAL 1 HOUR) AS late_count,
    count(*) - count(trimmed(ipp)) AS no_number_count,
    count(trimmed(date_naissance)) - count(parsed(date_naissance)) AS bad_birth_count
FROM (SELECT DISTINCT * FROM patient_updates)
GROUP BY hour_start, site
