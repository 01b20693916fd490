-- The tenant's own rows.
SELECT id, type FROM franchise WHERE name = 'Zarya Optics'
