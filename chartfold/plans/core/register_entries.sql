SELECT
    trimmed(r.ipp) AS ipp,
    trimmed(ipp_principal) AS principal,
    coalesce(folded(statut) = 'DEPRECIE', false) AS retired,
    retired AND principal IS NOT NULL AS retiring,
    parsed(date_modification) AS entered_on
FROM identifiants_ipp r
