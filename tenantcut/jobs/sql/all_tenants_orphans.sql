-- Per tenant name, kept rows whose reference lost its target in that tenant's copy.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL),
k_client_cards AS (SELECT n.tenant, x.id, CAST(NULL AS BIGINT) AS franchise, x.full_name, x.phone, x.email, x.city, x.birth_date, x.registered_at, x.tags FROM names n, client_cards x WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))),
k_client_notes AS (SELECT n.tenant, x.* FROM names n, client_notes x WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> n.tenant)),
k_departments AS (SELECT n.tenant, x.id, CAST(NULL AS BIGINT) AS franchise, x.department_type, x.name, x.city, x.opened_at FROM names n, departments x WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')),
k_prescriptions AS (SELECT n.tenant, x.* FROM names n, prescriptions x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)),
k_reevaluation AS (SELECT n.tenant, x.* FROM names n, reevaluation x WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)),
k_reevaluationgoods AS (SELECT n.tenant, x.* FROM names n, reevaluationgoods x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)),
k_services AS (SELECT n.tenant, x.id, x.order_id, x.servicetype_id, CASE WHEN EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> n.tenant) THEN CAST(1000000000 AS BIGINT) ELSE x.employee END AS employee, x.title, x.quantity, x.price, x.discount_pct, x.performed_at, x.entered_at FROM names n, services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)),
k_shop_orders AS (SELECT n.tenant, x.* FROM names n, shop_orders x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> n.tenant)),
k_users AS (SELECT n.tenant, x.id, CASE WHEN x.id IN (1000000000, 1000000001) THEN (SELECT min(d.id) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = n.tenant AND d.department_type = 'Офис') ELSE x.department_id END AS department_id, x.login, x.full_name, x.role, x.email, CAST(n.tenant AS VARCHAR) AS datasource, true AS can_login_without_certificate, x.created_at FROM names n, users x WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant)))
SELECT x.tenant, 'services' AS table_name, 'order_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.order_id AS BIGINT) AS missing_key FROM k_services x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_shop_orders p WHERE p.tenant = x.tenant AND p.id = x.order_id)
UNION ALL SELECT x.tenant, 'prescriptions' AS table_name, 'order_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.order_id AS BIGINT) AS missing_key FROM k_prescriptions x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_shop_orders p WHERE p.tenant = x.tenant AND p.id = x.order_id)
UNION ALL SELECT x.tenant, 'shop_orders' AS table_name, 'prescription_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.prescription_id AS BIGINT) AS missing_key FROM k_shop_orders x WHERE x.prescription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_prescriptions p WHERE p.tenant = x.tenant AND p.id = x.prescription_id)
UNION ALL SELECT x.tenant, 'shop_orders' AS table_name, 'department' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.department AS BIGINT) AS missing_key FROM k_shop_orders x WHERE x.department IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_departments p WHERE p.tenant = x.tenant AND p.id = x.department)
UNION ALL SELECT x.tenant, 'users' AS table_name, 'department_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.department_id AS BIGINT) AS missing_key FROM k_users x WHERE x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_departments p WHERE p.tenant = x.tenant AND p.id = x.department_id)
UNION ALL SELECT x.tenant, 'reevaluationgoods' AS table_name, 'dept_id' AS column_name, CAST(x.reeval_id AS BIGINT) AS row_id, CAST(x.dept_id AS BIGINT) AS missing_key FROM k_reevaluationgoods x WHERE x.dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_departments p WHERE p.tenant = x.tenant AND p.id = x.dept_id)
UNION ALL SELECT x.tenant, 'reevaluationgoods' AS table_name, 'reeval_id' AS column_name, CAST(x.reeval_id AS BIGINT) AS row_id, CAST(x.reeval_id AS BIGINT) AS missing_key FROM k_reevaluationgoods x WHERE x.reeval_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_reevaluation p WHERE p.tenant = x.tenant AND p.id = x.reeval_id)
UNION ALL SELECT x.tenant, 'client_notes' AS table_name, 'client_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.client_id AS BIGINT) AS missing_key FROM k_client_notes x WHERE x.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_client_cards p WHERE p.tenant = x.tenant AND p.id = x.client_id)
UNION ALL SELECT x.tenant, 'services' AS table_name, 'employee' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.employee AS BIGINT) AS missing_key FROM k_services x WHERE x.employee IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k_users p WHERE p.tenant = x.tenant AND p.id = x.employee)
