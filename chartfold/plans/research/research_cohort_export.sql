SELECT
    sha256('study-1:' || canonical_ipp) AS pseudonym,
    gender,
    CAST(year(birth_date) AS INTEGER) AS birth_year,
    deceased_date IS NOT NULL AS deceased,
    area,
    research_opposition IS NOT NULL AS answered
FROM numbered_patients
JOIN current_address USING (canonical_ipp)
LEFT JOIN latest_opposition USING (canonical_ipp)
WHERE research_opposition IS NOT TRUE
