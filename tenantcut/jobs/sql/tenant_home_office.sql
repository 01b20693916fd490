-- The tenant's offices.
SELECT d.id FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = 'Zarya Optics' AND d.department_type = 'Офис'
