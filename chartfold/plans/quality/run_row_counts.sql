SELECT 'patients' AS stage, count(*) AS row_count FROM patients
UNION ALL SELECT 'identifiants_ipp', count(*) FROM identifiants_ipp
UNION ALL SELECT 'adresses', count(*) FROM adresses
UNION ALL SELECT 'opposition_recherche', count(*) FROM opposition_recherche
UNION ALL SELECT 'identity_map', count(*) FROM identity_map
UNION ALL SELECT 'clean_addresses', count(*) FROM clean_addresses
UNION ALL SELECT 'distinct_addresses', count(*) FROM distinct_addresses
UNION ALL SELECT 'latest_opposition', count(*) FROM latest_opposition
UNION ALL SELECT 'patient_documents', count(*) FROM patient_documents
UNION ALL SELECT 'documents_with_address', count(patient_json -> 'address') FROM patient_documents
UNION ALL SELECT 'documents_with_answer', count(patient_json -> 'extension') FROM patient_documents
UNION ALL SELECT 'active_documents', count(*) FROM patient_documents
WHERE (patient_json ->> 'active') = 'true'
