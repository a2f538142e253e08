SELECT canonical_ipp, patient_json
FROM patient_documents
WHERE canonical_ipp IS NOT NULL
ORDER BY canonical_ipp
LIMIT 5
