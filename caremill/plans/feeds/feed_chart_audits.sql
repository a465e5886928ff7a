WITH named AS (
    SELECT file_path, row_no, stem, map(headers, list_resize(cells, len(headers))) AS c
    FROM {{sheet_rows}}
    WHERE file_path LIKE 'audits/%'
)
SELECT file_path, row_no, stem AS auditor, try_strptime(c['date'], '%Y-%m-%d')::DATE AS visit_date,
       try_strptime(c['audited_on'], '%Y-%m-%d')::DATE AS audited_on,
       coalesce(try_cast(c['year'] AS INTEGER), 0) AS year,
       c['exam'] AS exam, c['provider_id'] AS provider_id, c['chart_no'] AS chart_no,
       coalesce(try_cast(replace(c['score'], '%', '') AS DOUBLE) / 100, 0) AS score, c['remarks'] AS remarks
FROM named
QUALIFY NOT bool_or(concat(c['date'], c['exam']) = '') OVER (PARTITION BY file_path ORDER BY row_no)
