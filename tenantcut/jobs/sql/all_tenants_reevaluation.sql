-- Every tenant's copy of reevaluation: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.*
FROM names n, reevaluation x
WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> n.tenant)
