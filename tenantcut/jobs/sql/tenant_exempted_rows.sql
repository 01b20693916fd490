-- Rows kept only through an exemption.
SELECT 'users' AS table_name, x.id AS row_id FROM users x WHERE x.id IN (1000000000, 1000000001) AND EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> 'Zarya Optics')
UNION ALL SELECT 'client_cards', x.id FROM client_cards x WHERE x.id = 1000000002 AND EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')
UNION ALL SELECT 'departments', x.id FROM departments x WHERE (x.department_type = 'Цех' OR x.department_type IS NULL) AND EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')
