-- A period opens on a start whose eve no stay covers, and takes all stays up to the next opening.
WITH stays AS (
    SELECT
        canonical_ipp,
        period_start AS first_day,
        least(period_end, DATE '2026-01-01') AS last_day
    FROM clean_addresses
    WHERE first_day <= last_day
),
openings AS (
    SELECT DISTINCT s.canonical_ipp, s.first_day AS covered_from
    FROM stays s
    ANTI JOIN stays other
        ON other.canonical_ipp = s.canonical_ipp
        AND s.first_day - 1 BETWEEN other.first_day AND other.last_day
)
SELECT
    s.canonical_ipp,
    covered_from,
    max(last_day) AS covered_to,
    count(*) AS stay_count,
    CAST(
        covered_from - 1
        - lag(max(last_day)) OVER (PARTITION BY s.canonical_ipp ORDER BY covered_from) AS INTEGER
    ) AS gap_days
FROM stays s
ASOF JOIN openings o ON o.canonical_ipp = s.canonical_ipp AND first_day >= covered_from
GROUP BY s.canonical_ipp, covered_from
