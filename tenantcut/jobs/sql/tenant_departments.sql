-- The copy of departments for 'Zarya Optics' (application name = tenant name).
SELECT x.id, CAST(NULL AS BIGINT) AS franchise, x.department_type, x.name, x.city, x.opened_at FROM departments x WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics' AND x.department_type <> 'Цех')
