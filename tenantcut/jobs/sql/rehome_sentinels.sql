-- Sentinel users with the lowest own office id.
SELECT u.id, (SELECT min(d.id) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = 'Zarya Optics' AND d.department_type = 'Офис') AS department_id FROM users u WHERE u.id IN (1000000000, 1000000001)
