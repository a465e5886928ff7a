SELECT staff_id, s.provider_id, title, site, state, count(encounter_id) AS services, max(ts) AS last_service_at
FROM staff s LEFT JOIN encounters e ON e.provider_id = s.provider_id
WHERE regexp_matches(title, 'ENFERMERA ASISTENCIAL|MEDICO GENERAL|NUTRICIONISTA|PSICOLOG|QUIMICA FARMACEUTICA'
                            || '|REUMATOLOG|PEDIATRA|DERMATOLOG|GINECOOBSTETRA|INTERNISTA|PSIQUIATRA')
GROUP BY ALL
