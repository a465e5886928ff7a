-- All the waits, in order, from which approx_lab_turnaround estimates its quantiles.
SELECT make_date(year(validated_at), month(validated_at), 15) AS period, coalesce(panel, test_name) AS exam,
       list_sort(list(date_sub('second', entered_at, validated_at))) AS waits
FROM lab_results
WHERE validated_at >= entered_at AND exam IS NOT NULL
GROUP BY ALL
