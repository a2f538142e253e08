SELECT canonical_ipp, family_name, folded(given_names[1]) AS first_given, birth_date
FROM numbered_patients
WHERE family_name IS NOT NULL AND first_given IS NOT NULL AND birth_date <> DATE '1900-01-01'
