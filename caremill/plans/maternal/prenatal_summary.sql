SELECT period, coalesce(site_code, 'ALL') AS site_code, service_code, programme, count(member_id) AS visits
FROM {{classified_encounters}}
JOIN (VALUES ('70100', 'IngresoCPR'), ('7000075', 'IngresoCPR Telemedicina'), ('70101', 'ControlCPR'),
             ('7000076', 'ControlCPR Telemedicina')) AS programmes (service_code, programme) USING (service_code)
WHERE ts IS NOT NULL AND is_main IS NOT NULL
GROUP BY period, service_code, programme, ROLLUP (site_code)
