-- Every tenant's copy of users: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.id, CASE WHEN x.id IN (1000000000, 1000000001) THEN (SELECT min(d.id) FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name = n.tenant AND d.department_type = 'Офис') ELSE x.department_id END AS department_id, x.login, x.full_name, x.role, x.email, CAST(n.tenant AS VARCHAR) AS datasource, true AS can_login_without_certificate, x.created_at
FROM names n, users x
WHERE (x.id IN (1000000000, 1000000001) OR NOT EXISTS (SELECT 1 FROM departments d JOIN franchise f ON d.franchise = f.id WHERE d.id = x.department_id AND f.name <> n.tenant))
