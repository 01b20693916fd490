-- The copy of reevaluationgoods for 'Zarya Optics' (application name = tenant name).
SELECT x.* FROM reevaluationgoods x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> 'Zarya Optics')
