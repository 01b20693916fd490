-- Departments of another tenant.
SELECT x.id, x.franchise FROM departments x WHERE EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')
