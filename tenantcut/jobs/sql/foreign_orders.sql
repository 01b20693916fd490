-- Orders in another tenant's department.
SELECT x.id FROM shop_orders x WHERE EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department AND f.name <> 'Zarya Optics')
