-- Rows kept by every tenant, by one, and by none, per table.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT 'departments' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')) AS k FROM departments x) s
UNION ALL SELECT 'users' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant))) AS k FROM users x) s
UNION ALL SELECT 'client_cards' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))) AS k FROM client_cards x) s
UNION ALL SELECT 'client_notes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> n.tenant)) AS k FROM client_notes x) s
UNION ALL SELECT 'shop_orders' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> n.tenant)) AS k FROM shop_orders x) s
UNION ALL SELECT 'prescriptions' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS k FROM prescriptions x) s
UNION ALL SELECT 'services' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS k FROM services x) s
UNION ALL SELECT 'reevaluation' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)) AS k FROM reevaluation x) s
UNION ALL SELECT 'reevaluationgoods' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT count(*) FROM names)) AS shared_rows, count(*) FILTER (WHERE k = 1) AS owned_rows, count(*) FILTER (WHERE k = 0) AS dropped_rows FROM (SELECT (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)) AS k FROM reevaluationgoods x) s
