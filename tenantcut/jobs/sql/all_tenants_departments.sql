-- Every tenant's copy of departments: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.id, CAST(NULL AS BIGINT) AS franchise, x.department_type, x.name, x.city, x.opened_at
FROM names n, departments x
WHERE NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant AND x.department_type <> 'Цех')
