-- Owner name of every order.
SELECT o.id, f.name AS owner, CASE WHEN f.name IS NULL THEN 'shared' ELSE 'owned' END AS status FROM shop_orders o LEFT JOIN departments d ON o.department = d.id LEFT JOIN franchise f ON d.franchise = f.id AND f.name IS NOT NULL
