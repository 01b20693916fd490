-- Kept order lines per foreign user.
SELECT x.employee AS user_id, count(*) AS rows FROM services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> 'Zarya Optics') AND x.employee <> 1000000000 AND EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> 'Zarya Optics') GROUP BY x.employee
