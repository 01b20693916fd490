-- Client cards tagged with another tenant.
SELECT x.id FROM client_cards x WHERE EXISTS (SELECT 1 FROM franchise f WHERE f.id = x.franchise AND f.name <> 'Zarya Optics')
