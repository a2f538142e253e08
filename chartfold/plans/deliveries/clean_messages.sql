SELECT DISTINCT
    trimmed(u.ipp) AS ipp,
    update_id,
    changed_at,
    change_type = 'delete' AS deleted,
    folded(nom_naissance) AS family_name,
    folded(nom_usuel) AS usual_name,
    given_list(prenoms) AS given_names,
    parsed(date_naissance) AS birth_date,
    gender_of(sexe) AS gender,
    parsed(date_deces) AS deceased_date,
    parsed(date_fin_validite) AS validity_end_date
FROM patient_updates u
WHERE trimmed(u.ipp) IS NOT NULL
