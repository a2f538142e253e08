SELECT
    CAST(year(period_start) AS INTEGER) AS move_year,
    from_area,
    area AS to_area,
    count(*) AS move_count,
    count(DISTINCT canonical_ipp) AS person_count
FROM (
    SELECT *, lag(area) OVER history AS from_area
    FROM located_addresses
    WHERE period_start IS NOT NULL AND area <> 'unknown'
    WINDOW history AS (PARTITION BY canonical_ipp ORDER BY period_start, line, postal_code, city)
    QUALIFY postal_code <> lag(postal_code) OVER history
)
GROUP BY ALL
