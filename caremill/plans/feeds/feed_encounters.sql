SELECT encounter_id, make_date(year(ts), month(ts), 15) AS period, ts, order_no, site_code, member_id, sex, birth_date,
       try_cast(regexp_extract(age_years, '^[0-9]+$') AS INTEGER) AS age_years,
       try_cast(regexp_extract(age_months, '^[0-9]+$') AS INTEGER) AS age_months,
       try_cast(regexp_extract(age_days, '^[0-9]+$') AS INTEGER) AS age_days,
       provider_id, provider_name, service_code, procedure_code, diagnosis, remark, loaded_at
FROM encounters
WHERE loaded_at IS NOT NULL
