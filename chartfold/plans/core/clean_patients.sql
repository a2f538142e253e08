SELECT
    trimmed(p.ipp) AS ipp,
    coalesce(m.canonical_ipp, trimmed(p.ipp)) AS canonical_ipp,
    folded(nom_naissance) AS family_name,
    folded(nom_usuel) AS usual_name,
    given_list(prenoms) AS given_names,
    parsed(date_naissance) AS birth_date,
    gender_of(sexe) AS gender,
    parsed(date_deces) AS deceased_date,
    parsed(date_fin_validite) AS validity_end_date
FROM patients p
LEFT JOIN number_lookup m ON m.ipp = trimmed(p.ipp)
