SELECT *,
       (year(period) - year(birth_date) - (strftime(period, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER)::INTEGER
           AS age_years,
       date_diff('month', birth_date, period)::INTEGER AS age_months
FROM {{roster_records}}
