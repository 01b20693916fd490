-- Rows whose path to an owner breaks.  A place is a row that others are judged by, with the tenant name it reaches.
WITH tenants AS (SELECT 'franchise' AS kind, id, name FROM franchise),
shops AS (SELECT 'departments' AS kind, d.id, f.name FROM departments d LEFT JOIN franchise f ON d.franchise = f.id),
exported AS (
  SELECT row_id, table_name, id, department, department_id, location, NULL AS order_id, NULL AS franchise, user_id,
    coalesce(revision_id, cancellation_id, ordertosupplier_id) AS document FROM crm_stock
  UNION ALL SELECT row_id, table_name, id, department, NULL, NULL, order_id, NULL, NULL, return_id FROM crm_order_parts
  UNION ALL SELECT row_id, table_name, id, NULL, department_id, NULL, NULL, franchise, user_id, coalesce(discount_id, common_discount)
  FROM crm_offices
  UNION ALL SELECT row_id, table_name, id, NULL, NULL, NULL, NULL, franchise_id, NULL, servicetype FROM crm_catalogues),
places AS (
  FROM tenants UNION ALL FROM shops
  UNION ALL SELECT 'shop_orders', o.id, name FROM shop_orders o LEFT JOIN shops s ON o.department = s.id
  UNION ALL SELECT 'users', u.id, name FROM users u LEFT JOIN shops s ON u.department_id = s.id
  UNION ALL SELECT 'client_cards', c.id, name FROM client_cards c LEFT JOIN franchise f ON c.franchise = f.id
  UNION ALL SELECT table_name, e.id, name FROM exported e LEFT JOIN shops s ON s.id = coalesce(department, department_id, location)
  WHERE table_name IN ('revisions', 'cancellations', 'orderstosuppliers', 'returns', 'goods')
  UNION ALL SELECT table_name, e.id, name FROM exported e LEFT JOIN franchise f ON e.franchise = f.id
  WHERE table_name IN ('discounts', 'servicestypes')),
links AS (
  SELECT 'departments' AS table_name, id AS row_id, 'franchise' AS column_name, 'franchise' AS kind, franchise AS link FROM departments
  UNION ALL SELECT 'users', id, 'department_id', 'departments', department_id FROM users
  UNION ALL SELECT 'client_cards', id, 'franchise', 'franchise', franchise FROM client_cards
  UNION ALL SELECT 'client_notes', id, 'client_id', 'client_cards', client_id FROM client_notes
  UNION ALL SELECT 'shop_orders', id, 'department', 'departments', department FROM shop_orders
  UNION ALL SELECT 'prescriptions', id, 'order_id', 'shop_orders', order_id FROM prescriptions
  UNION ALL SELECT 'services', id, 'order_id', 'shop_orders', order_id FROM services
  UNION ALL SELECT 'reevaluationgoods', reeval_id, 'dept_id', 'departments', dept_id FROM reevaluationgoods
  UNION ALL SELECT table_name, row_id, 'department', 'departments', department FROM exported
  WHERE table_name IN ('cancellations', 'revisions', 'supplies')
  UNION ALL SELECT table_name, row_id, 'location', 'departments', location FROM exported WHERE table_name = 'goods'
  UNION ALL SELECT table_name, row_id, 'department_id', 'departments', department_id FROM exported
  WHERE table_name IN ('access_journal', 'registry_records_settings', 'versions_browsers', 'orderstosuppliers', 'newsdepartments',
    'departmentssettings', 'legalentitiesdepartments', 'legalentityrules')
  UNION ALL SELECT table_name, row_id, 'order_id', 'shop_orders', order_id FROM exported
  WHERE table_name IN ('returns', 'medicalchartinstances', 'orderspayments', 'orderspaymentssections', 'orderspaymentssubsections',
    'orderscomments', 'ordersframes', 'cancelledordersgoods', 'expectedlenses', 'expectedglasses', 'applieddiscounts')
  UNION ALL SELECT table_name, row_id, 'user_id', 'users', user_id FROM exported WHERE table_name = 'newsusers'
  UNION ALL SELECT table_name, row_id, 'id', 'goods', id FROM exported
  WHERE table_name IN ('accessories', 'glasses', 'lenses', 'sunglasses')
  UNION ALL SELECT table_name, row_id, 'revision_id', 'revisions', document FROM exported
  WHERE table_name LIKE 'revisions_%'
  UNION ALL SELECT table_name, row_id, 'cancellation_id', 'cancellations', document FROM exported WHERE table_name = 'cancellationsgoods'
  UNION ALL SELECT table_name, row_id, 'ordertosupplier_id', 'orderstosuppliers', document FROM exported
  WHERE table_name LIKE 'orderstosuppliers_%'
  UNION ALL SELECT table_name, row_id, 'return_id', 'returns', document FROM exported
  WHERE table_name IN ('returnedgoods', 'servicesreturns')
  UNION ALL SELECT table_name, row_id, 'franchise', 'franchise', franchise FROM exported WHERE table_name = 'discounts'
  UNION ALL SELECT table_name, row_id, 'franchise_id', 'franchise', franchise FROM exported WHERE table_name = 'servicestypes'
  UNION ALL SELECT table_name, row_id, 'discount_id', 'discounts', document FROM exported WHERE table_name = 'discountsdepartments'
  UNION ALL SELECT table_name, row_id, 'common_discount', 'discounts', document FROM exported WHERE table_name = 'discountsdetalizations'
  UNION ALL SELECT table_name, row_id, 'servicetype', 'servicestypes', document FROM exported WHERE table_name = 'servicestypes_groups')
SELECT table_name, row_id, column_name,
  CASE WHEN link IS NULL THEN 'null' WHEN p.id IS NULL THEN 'missing' ELSE 'broken later' END AS reason
FROM links LEFT JOIN places p ON links.kind = p.kind AND links.link = p.id
WHERE p.name IS NULL
