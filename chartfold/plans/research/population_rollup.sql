WITH present AS (
    SELECT
        area,
        gender,
        research_opposition,
        date_sub('year', birth_date, DATE '2026-01-01') // 10 * 10 AS decade,
        CASE
            WHEN birth_date IS NULL OR birth_date > DATE '2026-01-01' THEN 'unknown'
            WHEN birth_date = DATE '1900-01-01' THEN 'unknown'
            WHEN decade >= 90 THEN '90+'
            ELSE decade || '-' || (decade + 9)
        END AS age_band
    FROM numbered_patients
    JOIN current_address USING (canonical_ipp)
    LEFT JOIN latest_opposition USING (canonical_ipp)
    WHERE deceased_date IS NULL AND coalesce(validity_end_date >= DATE '2026-01-01', true)
)
SELECT
    coalesce(p.area, 'all') AS area,
    coalesce(p.gender, 'all') AS gender,
    coalesce(p.age_band, 'all') AS age_band,
    count(*) AS patient_count,
    count(research_opposition) AS answered,
    count(*) FILTER (research_opposition) AS opposed,
    opposed / nullif(answered, 0) AS opposed_share
FROM present p
GROUP BY ROLLUP (p.area, p.gender, p.age_band)
