-- Offices per tenant name, zero included.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL) SELECT n.tenant, (SELECT count(*) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = n.tenant AND d.department_type = 'Офис') AS offices FROM names n
