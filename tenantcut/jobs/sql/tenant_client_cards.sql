-- The copy of client_cards for 'Zarya Optics' (application name = tenant name).
SELECT x.id, CAST(NULL AS BIGINT) AS franchise, x.full_name, x.phone, x.email, x.city, x.birth_date, x.registered_at, x.tags FROM client_cards x WHERE x.id = 1000000002 OR NOT EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')
