SELECT * FROM best_patient_record WHERE canonical_ipp IS NOT NULL
