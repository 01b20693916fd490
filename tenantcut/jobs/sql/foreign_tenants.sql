-- Tenant rows foreign to 'Zarya Optics'.
SELECT id FROM franchise WHERE name <> 'Zarya Optics'
