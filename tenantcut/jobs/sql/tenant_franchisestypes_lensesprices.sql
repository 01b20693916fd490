-- The copy of franchisestypes_lensesprices for 'Zarya Optics' (application name = tenant name).
SELECT * FROM franchisestypes_lensesprices x WHERE false
