-- Rows before and after the split of 'Zarya Optics', per table.
SELECT table_name, rows_before, rows_left, rows_before - rows_left AS rows_deleted FROM (
SELECT 'franchise' AS table_name, (SELECT count(*) FROM franchise) AS rows_before, (SELECT count(*) FROM (SELECT * FROM franchise x WHERE false) c) AS rows_left
UNION ALL SELECT 'departments' AS table_name, (SELECT count(*) FROM departments) AS rows_before, (SELECT count(*) FROM (SELECT x.id, CAST(NULL AS BIGINT) AS franchise, x.department_type, x.name, x.city, x.opened_at FROM departments x WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics' AND x.department_type <> 'Цех')) c) AS rows_left
UNION ALL SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before, (SELECT count(*) FROM (SELECT x.id, CASE WHEN x.id IN (1000000000, 1000000001) THEN (SELECT min(d.id) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = 'Zarya Optics' AND d.department_type = 'Офис') ELSE x.department_id END AS department_id, x.login, x.full_name, x.role, x.email, CAST('Zarya Optics' AS VARCHAR) AS datasource, true AS can_login_without_certificate, x.created_at FROM users x WHERE x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'client_cards' AS table_name, (SELECT count(*) FROM client_cards) AS rows_before, (SELECT count(*) FROM (SELECT x.id, CAST(NULL AS BIGINT) AS franchise, x.full_name, x.phone, x.email, x.city, x.birth_date, x.registered_at, x.tags FROM client_cards x WHERE x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'client_notes' AS table_name, (SELECT count(*) FROM client_notes) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM client_notes x WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM shop_orders x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'prescriptions' AS table_name, (SELECT count(*) FROM prescriptions) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM prescriptions x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'services' AS table_name, (SELECT count(*) FROM services) AS rows_before, (SELECT count(*) FROM (SELECT x.id, x.order_id, x.servicetype_id, CASE WHEN EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> 'Zarya Optics') THEN CAST(1000000000 AS BIGINT) ELSE x.employee END AS employee, x.title, x.quantity, x.price, x.discount_pct, x.performed_at, x.entered_at FROM services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'reevaluation' AS table_name, (SELECT count(*) FROM reevaluation) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM reevaluation x WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'reevaluationgoods' AS table_name, (SELECT count(*) FROM reevaluationgoods) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM reevaluationgoods x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> 'Zarya Optics')) c) AS rows_left
UNION ALL SELECT 'lensesprices' AS table_name, (SELECT count(*) FROM lensesprices) AS rows_before, (SELECT count(*) FROM (SELECT x.* FROM lensesprices x WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = 'standard'))) c) AS rows_left
UNION ALL SELECT 'franchisestypes_lensesprices' AS table_name, (SELECT count(*) FROM franchisestypes_lensesprices) AS rows_before, (SELECT count(*) FROM (SELECT * FROM franchisestypes_lensesprices x WHERE false) c) AS rows_left
) s
