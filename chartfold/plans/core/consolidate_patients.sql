SELECT canonical_ipp, patient_json FROM patient_documents
