SELECT * EXCLUDE (copies, place)
FROM ranked_records
QUALIFY place = min(place) OVER (PARTITION BY canonical_ipp)
