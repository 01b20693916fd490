-- Input rows whose reference names no target row.
SELECT 'services' AS table_name, 'order_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.order_id AS BIGINT) AS missing_key FROM services x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = x.order_id)
UNION ALL SELECT 'prescriptions' AS table_name, 'order_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.order_id AS BIGINT) AS missing_key FROM prescriptions x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = x.order_id)
UNION ALL SELECT 'shop_orders' AS table_name, 'prescription_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.prescription_id AS BIGINT) AS missing_key FROM shop_orders x WHERE x.prescription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prescriptions p WHERE p.id = x.prescription_id)
UNION ALL SELECT 'shop_orders' AS table_name, 'department' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.department AS BIGINT) AS missing_key FROM shop_orders x WHERE x.department IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.id = x.department)
UNION ALL SELECT 'users' AS table_name, 'department_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.department_id AS BIGINT) AS missing_key FROM users x WHERE x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.id = x.department_id)
UNION ALL SELECT 'reevaluationgoods' AS table_name, 'dept_id' AS column_name, CAST(x.reeval_id AS BIGINT) AS row_id, CAST(x.dept_id AS BIGINT) AS missing_key FROM reevaluationgoods x WHERE x.dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.id = x.dept_id)
UNION ALL SELECT 'reevaluationgoods' AS table_name, 'reeval_id' AS column_name, CAST(x.reeval_id AS BIGINT) AS row_id, CAST(x.reeval_id AS BIGINT) AS missing_key FROM reevaluationgoods x WHERE x.reeval_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reevaluation p WHERE p.id = x.reeval_id)
UNION ALL SELECT 'client_notes' AS table_name, 'client_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.client_id AS BIGINT) AS missing_key FROM client_notes x WHERE x.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_cards p WHERE p.id = x.client_id)
UNION ALL SELECT 'services' AS table_name, 'employee' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.employee AS BIGINT) AS missing_key FROM services x WHERE x.employee IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = x.employee)
UNION ALL SELECT 'departments' AS table_name, 'franchise' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.franchise AS BIGINT) AS missing_key FROM departments x WHERE x.franchise IS NOT NULL AND NOT EXISTS (SELECT 1 FROM franchise p WHERE p.id = x.franchise)
UNION ALL SELECT 'client_cards' AS table_name, 'franchise' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.franchise AS BIGINT) AS missing_key FROM client_cards x WHERE x.franchise IS NOT NULL AND NOT EXISTS (SELECT 1 FROM franchise p WHERE p.id = x.franchise)
UNION ALL SELECT 'client_notes' AS table_name, 'author_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.author_id AS BIGINT) AS missing_key FROM client_notes x WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = x.author_id)
UNION ALL SELECT 'prescriptions' AS table_name, 'doctor_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.doctor_id AS BIGINT) AS missing_key FROM prescriptions x WHERE x.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = x.doctor_id)
UNION ALL SELECT 'reevaluation' AS table_name, 'author_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.author_id AS BIGINT) AS missing_key FROM reevaluation x WHERE x.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = x.author_id)
UNION ALL SELECT 'shop_orders' AS table_name, 'client_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.client_id AS BIGINT) AS missing_key FROM shop_orders x WHERE x.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_cards p WHERE p.id = x.client_id)
UNION ALL SELECT 'prescriptions' AS table_name, 'client_id' AS column_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.client_id AS BIGINT) AS missing_key FROM prescriptions x WHERE x.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client_cards p WHERE p.id = x.client_id)
UNION ALL SELECT 'franchisestypes_lensesprices' AS table_name, 'rule_id' AS column_name, CAST(x.rule_id AS BIGINT) AS row_id, CAST(x.rule_id AS BIGINT) AS missing_key FROM franchisestypes_lensesprices x WHERE x.rule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lensesprices p WHERE p.id = x.rule_id)
