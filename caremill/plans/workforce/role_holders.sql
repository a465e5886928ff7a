SELECT * FROM {{role_rows}} WHERE role = 'Cronicos' OR role_2 = 'Cronicos'
