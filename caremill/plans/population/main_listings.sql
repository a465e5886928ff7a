-- The member rows at main sites, with completed years at the period.
SELECT period, site_code, member_id, sex,
       year(period) - year(birth_date) - (strftime(period, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER AS years
FROM members
WHERE site_code IN (SELECT site_code FROM sites WHERE is_main)
