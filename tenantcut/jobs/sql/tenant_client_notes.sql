-- The copy of client_notes for 'Zarya Optics' (application name = tenant name).
SELECT x.* FROM client_notes x WHERE NOT EXISTS (SELECT 1 FROM client_cards c JOIN franchise f ON c.franchise = f.id WHERE c.id = x.client_id AND f.name <> 'Zarya Optics')
