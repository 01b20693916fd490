-- Per table: the rows of all typed tenants' copies together, and the rows stored when those that tenants see alike are stored once.
WITH typed AS (SELECT name AS tenant, arg_min(type, id) FILTER (WHERE type IS NOT NULL) AS ttype FROM franchise WHERE name IS NOT NULL GROUP BY name HAVING count(type) > 0)
SELECT 'franchise' AS table_name, CAST(0 AS BIGINT) AS copied_rows, CAST(0 AS BIGINT) AS stored_rows
UNION ALL SELECT 'departments', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')) AS v FROM departments x) s
UNION ALL SELECT 'users', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant))) AS c, (SELECT count(*) FROM typed n WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant))) AS v FROM users x) s
UNION ALL SELECT 'client_cards', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))) AS c, (SELECT least(count(*), 1) FROM typed n WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))) AS v FROM client_cards x) s
UNION ALL SELECT 'client_notes', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> n.tenant)) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> n.tenant)) AS v FROM client_notes x) s
UNION ALL SELECT 'shop_orders', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> n.tenant)) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> n.tenant)) AS v FROM shop_orders x) s
UNION ALL SELECT 'prescriptions', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS v FROM prescriptions x) s
UNION ALL SELECT 'services', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS c, (SELECT count(DISTINCT EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> n.tenant)) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)) AS v FROM services x) s
UNION ALL SELECT 'reevaluation', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)) AS v FROM reevaluation x) s
UNION ALL SELECT 'reevaluationgoods', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)) AS c, (SELECT least(count(*), 1) FROM typed n WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)) AS v FROM reevaluationgoods x) s
UNION ALL SELECT 'lensesprices', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS BIGINT) FROM (SELECT (SELECT count(*) FROM typed n WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = n.ttype))) AS c, (SELECT least(count(*), 1) FROM typed n WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = n.ttype))) AS v FROM lensesprices x) s
UNION ALL SELECT 'franchisestypes_lensesprices', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
