SELECT provider_id, coalesce(status, 'EXTERNO') AS status,
       CASE WHEN staff_id IS NOT NULL THEN concat(first_names, ' ', last_names) END AS full_name,
       coalesce(site, 'EXTERNO') AS site, coalesce(title, 'EXTERNO') AS title,
       greatest(date_diff('month', hired_on, DATE '2024-07-05') - (day(hired_on) > 5)::INTEGER,
           0)::INTEGER AS tenure_months,
       if(tenure_months <= 4, 1, 2) AS tenure_flag
FROM (SELECT DISTINCT provider_id FROM encounters WHERE provider_id IS NOT NULL)
LEFT JOIN {{latest_staff}} USING (provider_id)
