-- Every tenant's copy of reevaluationgoods: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.*
FROM names n, reevaluationgoods x
WHERE NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.dept_id AND f.name <> n.tenant)
