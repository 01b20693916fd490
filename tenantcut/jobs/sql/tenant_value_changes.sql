-- Values the split of 'Zarya Optics' changes in kept rows.
WITH d AS (SELECT x.id, x.franchise, x.department_type, x.name, x.city, x.opened_at FROM departments x WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics' AND x.department_type <> 'Цех')),
c AS (SELECT x.id, x.franchise, x.full_name, x.phone, x.email, x.city, x.birth_date, x.registered_at, x.tags FROM client_cards x WHERE x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')),
u AS (SELECT x.* FROM users x WHERE x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> 'Zarya Optics')),
s AS (SELECT x.* FROM services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> 'Zarya Optics'))
SELECT 'departments' AS table_name, id AS row_id, 'franchise' AS column_name, CAST(franchise AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM d WHERE franchise IS NOT NULL
UNION ALL SELECT 'client_cards', id, 'franchise', CAST(franchise AS VARCHAR), NULL FROM c WHERE franchise IS NOT NULL
UNION ALL SELECT 'users', id, 'datasource', datasource, 'Zarya Optics' FROM u WHERE datasource IS DISTINCT FROM 'Zarya Optics'
UNION ALL SELECT 'users', id, 'can_login_without_certificate', CASE WHEN can_login_without_certificate THEN 'true' WHEN NOT can_login_without_certificate THEN 'false' END, 'true' FROM u WHERE can_login_without_certificate IS DISTINCT FROM true
UNION ALL SELECT 'services', x.id, 'employee', CAST(x.employee AS VARCHAR), '1000000000' FROM s x WHERE x.employee <> 1000000000 AND EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> 'Zarya Optics')
