-- The copy of franchise for 'Zarya Optics' (application name = tenant name).
SELECT * FROM franchise x WHERE false
