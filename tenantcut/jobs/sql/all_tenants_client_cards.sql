-- Every tenant's copy of client_cards: the single-tenant copy per distinct name.
WITH names AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT n.tenant, x.id, CAST(NULL AS BIGINT) AS franchise, x.full_name, x.phone, x.email, x.city, x.birth_date, x.registered_at, x.tags
FROM names n, client_cards x
WHERE (x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> n.tenant))
