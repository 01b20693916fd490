-- The copy of users for 'Zarya Optics' (application name = tenant name).
SELECT x.id, CASE WHEN x.id IN (1000000000, 1000000001) THEN (SELECT min(d.id) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = 'Zarya Optics' AND d.department_type = 'Офис') ELSE x.department_id END AS department_id, x.login, x.full_name, x.role, x.email, CAST('Zarya Optics' AS VARCHAR) AS datasource, true AS can_login_without_certificate, x.created_at FROM users x WHERE x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> 'Zarya Optics')
