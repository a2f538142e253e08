SELECT 'patients' AS table_name, *
FROM (SELECT trimmed(ipp) AS number, * FROM patients)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    ipp, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite
))
UNION ALL BY NAME
SELECT 'identifiants_ipp' AS table_name, *
FROM (SELECT trimmed(ipp) AS number, * FROM identifiants_ipp)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (ipp, statut, ipp_principal, date_modification))
UNION ALL BY NAME
SELECT 'adresses' AS table_name, *
FROM (SELECT trimmed(ipp) AS number, * FROM adresses)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    ipp, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin
))
UNION ALL BY NAME
SELECT 'opposition_recherche' AS table_name, *
FROM (SELECT trimmed(ipp) AS number, * FROM opposition_recherche)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (ipp, opposition, date_recueil))
