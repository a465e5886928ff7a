-- The 45 bands over a relation counted(period, site_code, listed, sex, age), where listed is null on filler rows.
SELECT period, coalesce(site_code, 'ALL') AS site_code,
       count(listed) AS all_any,
       count(*) FILTER (sex = 'F') AS f_any,
       count(*) FILTER (sex = 'M') AS m_any,
       count(*) FILTER (age <= 0) AS all_to_0,
       count(*) FILTER (age <= 0 AND sex = 'F') AS f_to_0,
       count(*) FILTER (age <= 0 AND sex = 'M') AS m_to_0,
       count(*) FILTER (age BETWEEN 1 AND 4) AS all_1_4,
       count(*) FILTER (age BETWEEN 1 AND 4 AND sex = 'F') AS f_1_4,
       count(*) FILTER (age BETWEEN 1 AND 4 AND sex = 'M') AS m_1_4,
       count(*) FILTER (age <= 4) AS all_to_4,
       count(*) FILTER (age <= 4 AND sex = 'F') AS f_to_4,
       count(*) FILTER (age <= 4 AND sex = 'M') AS m_to_4,
       count(*) FILTER (age BETWEEN 5 AND 14) AS all_5_14,
       count(*) FILTER (age BETWEEN 5 AND 14 AND sex = 'F') AS f_5_14,
       count(*) FILTER (age BETWEEN 5 AND 14 AND sex = 'M') AS m_5_14,
       count(*) FILTER (age BETWEEN 6 AND 19) AS all_6_19,
       count(*) FILTER (age BETWEEN 6 AND 19 AND sex = 'F') AS f_6_19,
       count(*) FILTER (age BETWEEN 6 AND 19 AND sex = 'M') AS m_6_19,
       count(*) FILTER (age BETWEEN 15 AND 44) AS all_15_44,
       count(*) FILTER (age BETWEEN 15 AND 44 AND sex = 'F') AS f_15_44,
       count(*) FILTER (age BETWEEN 15 AND 44 AND sex = 'M') AS m_15_44,
       count(*) FILTER (age BETWEEN 45 AND 59) AS all_45_59,
       count(*) FILTER (age BETWEEN 45 AND 59 AND sex = 'F') AS f_45_59,
       count(*) FILTER (age BETWEEN 45 AND 59 AND sex = 'M') AS m_45_59,
       count(*) FILTER (age >= 60) AS all_60_up,
       count(*) FILTER (age >= 60 AND sex = 'F') AS f_60_up,
       count(*) FILTER (age >= 60 AND sex = 'M') AS m_60_up,
       count(*) FILTER (age BETWEEN 12 AND 17) AS all_12_17,
       count(*) FILTER (age BETWEEN 18 AND 28) AS all_18_28,
       count(*) FILTER (age BETWEEN 29 AND 59) AS all_29_59,
       count(*) FILTER (age BETWEEN 15 AND 19 AND sex = 'F') AS f_15_19,
       count(*) FILTER (age BETWEEN 15 AND 49 AND sex = 'F') AS f_15_49,
       count(*) FILTER (age BETWEEN 10 AND 49 AND sex = 'F') AS f_10_49,
       count(*) FILTER (age BETWEEN 10 AND 14 AND sex = 'F') AS f_10_14,
       count(*) FILTER (age BETWEEN 14 AND 49 AND sex = 'F') AS f_14_49,
       count(*) FILTER (age >= 18 AND sex = 'F') AS f_18_up,
       count(*) FILTER (age >= 18) AS all_18_up,
       count(*) FILTER (age BETWEEN 6 AND 10) AS all_6_10,
       count(*) FILTER (age BETWEEN 18 AND 85) AS all_18_85,
       count(*) FILTER (age >= 40) AS all_40_up,
       count(*) FILTER (age <= 17) AS all_to_17,
       count(*) FILTER (age <= 40) AS all_to_40,
       count(*) FILTER (age <= 2) AS all_to_2,
       count(*) FILTER (age <= 15) AS all_to_15,
       count(*) FILTER (age >= 65) AS all_65_up
FROM counted
GROUP BY period, ROLLUP (site_code)
