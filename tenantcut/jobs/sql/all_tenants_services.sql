-- Every tenant's copy of services: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.id, x.order_id, x.servicetype_id, CASE WHEN EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> n.tenant) THEN CAST(1000000000 AS BIGINT) ELSE x.employee END AS employee, x.title, x.quantity, x.price, x.discount_pct, x.performed_at, x.entered_at
FROM names n, services x
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> n.tenant)
