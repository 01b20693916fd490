-- Rows left per tenant and table, for every tenant whose type is known.
WITH typed AS (SELECT name AS tenant, arg_min(type, id) FILTER (WHERE type IS NOT NULL) AS ttype FROM franchise WHERE name IS NOT NULL GROUP BY name HAVING count(type) > 0)
SELECT n.tenant, 'franchise' AS table_name, CAST(0 AS BIGINT) AS rows_left FROM typed n
UNION ALL SELECT n.tenant, 'departments', (SELECT count(*) FROM departments x WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')) FROM typed n
UNION ALL SELECT n.tenant, 'users', (SELECT count(*) FROM users x WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant))) FROM typed n
UNION ALL SELECT n.tenant, 'client_cards', (SELECT count(*) FROM client_cards x WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))) FROM typed n
UNION ALL SELECT n.tenant, 'client_notes', (SELECT count(*) FROM client_notes x WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'shop_orders', (SELECT count(*) FROM shop_orders x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'prescriptions', (SELECT count(*) FROM prescriptions x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'services', (SELECT count(*) FROM services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'reevaluation', (SELECT count(*) FROM reevaluation x WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'reevaluationgoods', (SELECT count(*) FROM reevaluationgoods x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)) FROM typed n
UNION ALL SELECT n.tenant, 'lensesprices', (SELECT count(*) FROM lensesprices x WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = n.ttype))) FROM typed n
UNION ALL SELECT n.tenant, 'franchisestypes_lensesprices' AS table_name, CAST(0 AS BIGINT) AS rows_left FROM typed n
