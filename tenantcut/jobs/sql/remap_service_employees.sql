-- Every order line, foreign staff replaced by the system user.
SELECT x.id, x.order_id, x.servicetype_id, CASE WHEN EXISTS (SELECT 1 FROM users u JOIN departments d ON u.department_id = d.id JOIN franchise f ON d.franchise = f.id WHERE u.id = x.employee AND f.name <> 'Zarya Optics') THEN CAST(1000000000 AS BIGINT) ELSE x.employee END AS employee, x.title, x.quantity, x.price, x.discount_pct, x.performed_at, x.entered_at FROM services x
