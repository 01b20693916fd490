-- Order lines whose order is not foreign.
SELECT x.* FROM services x WHERE NOT EXISTS (SELECT 1 FROM shop_orders o JOIN departments d ON o.department = d.id JOIN franchise f ON d.franchise = f.id WHERE o.id = x.order_id AND f.name <> 'Zarya Optics')
