-- The copy of shop_orders for 'Zarya Optics' (application name = tenant name).
SELECT x.* FROM shop_orders x WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> 'Zarya Optics')
