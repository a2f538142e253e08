-- Patching an empty object with another drops the other's null fields, except inside lists.
SELECT
    p.canonical_ipp,
    CAST(json_merge_patch('{}', to_json({
        'resourceType': 'Patient',
        'id': p.canonical_ipp,
        'identifier': [json_merge_patch('{}', to_json({
            'system': 'https://hospital.example/identifiers/ipp', 'value': p.canonical_ipp
        }))],
        'active': validity_end_date IS NULL OR validity_end_date >= DATE '2026-01-01',
        'name': [
            json_merge_patch('{}', to_json(entry))
            FOR entry IN [
                {'use': 'official', 'family': family_name, 'given': given_names},
                {'use': 'usual', 'family': usual_name, 'given': given_names}
            ]
            IF entry.use = 'official' OR usual_name <> family_name
        ],
        'gender': gender,
        'birthDate': birth_date,
        'deceasedDateTime': deceased_date,
        'address': [json_merge_patch('{}', to_json(entry)) FOR entry IN address],
        'extension': CASE WHEN research_opposition IS NOT NULL THEN [{
            'url': 'https://hospital.example/fhir/StructureDefinition/research-opposition',
            'valueBoolean': research_opposition
        }] END
    })) AS VARCHAR) AS patient_json
FROM best_patient_record p
LEFT JOIN nest_addresses a ON a.canonical_ipp = p.canonical_ipp
LEFT JOIN latest_opposition o ON o.canonical_ipp = p.canonical_ipp
