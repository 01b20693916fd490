-- Row counts of the twelve snapshot tables.
SELECT 'franchise' AS table_name, count(*) AS rows FROM franchise
UNION ALL SELECT 'departments' AS table_name, count(*) AS rows FROM departments
UNION ALL SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'client_cards' AS table_name, count(*) AS rows FROM client_cards
UNION ALL SELECT 'client_notes' AS table_name, count(*) AS rows FROM client_notes
UNION ALL SELECT 'shop_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'prescriptions' AS table_name, count(*) AS rows FROM prescriptions
UNION ALL SELECT 'services' AS table_name, count(*) AS rows FROM services
UNION ALL SELECT 'reevaluation' AS table_name, count(*) AS rows FROM reevaluation
UNION ALL SELECT 'reevaluationgoods' AS table_name, count(*) AS rows FROM reevaluationgoods
UNION ALL SELECT 'lensesprices' AS table_name, count(*) AS rows FROM lensesprices
UNION ALL SELECT 'franchisestypes_lensesprices' AS table_name, count(*) AS rows FROM franchisestypes_lensesprices
