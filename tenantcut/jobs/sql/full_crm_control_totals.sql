-- Money of every tenant's copy next to that of the shared database.
WITH shop AS (SELECT d.id, f.name FROM departments d JOIN franchise f ON d.franchise = f.id WHERE f.name IS NOT NULL),
orders AS (SELECT o.id, name FROM shop_orders o JOIN shop ON o.department = shop.id),
purchases AS (SELECT s.id, name FROM crm_stock s JOIN shop ON s.department_id = shop.id WHERE table_name = 'orderstosuppliers'),
refunds AS (SELECT r.id, name FROM crm_order_parts r JOIN shop ON r.department = shop.id WHERE table_name = 'returns'),
amounts AS (
  SELECT 'shop_orders' AS table_name, total AS amount, name FROM shop_orders LEFT JOIN shop ON department = shop.id
  UNION ALL SELECT 'services', price, name FROM services LEFT JOIN orders ON order_id = orders.id
  UNION ALL SELECT table_name, total, name FROM crm_stock s LEFT JOIN shop ON s.department = shop.id WHERE table_name = 'supplies'
  UNION ALL SELECT table_name, cost, name FROM crm_stock s LEFT JOIN shop ON s.location = shop.id WHERE table_name = 'goods'
  UNION ALL SELECT table_name, price, name FROM crm_stock s LEFT JOIN purchases p ON s.ordertosupplier_id = p.id
  WHERE table_name = 'orderstosuppliersgoods'
  UNION ALL SELECT table_name, CASE table_name WHEN 'ordersframes' THEN price ELSE amount END, name
  FROM crm_order_parts c LEFT JOIN orders ON c.order_id = orders.id
  WHERE table_name IN ('ordersframes', 'orderspayments', 'orderspaymentssections', 'orderspaymentssubsections')
  UNION ALL SELECT table_name, amount, name FROM crm_order_parts c LEFT JOIN refunds r ON c.return_id = r.id
  WHERE table_name = 'servicesreturns'),
tenants AS (SELECT DISTINCT name AS tenant FROM franchise WHERE name IS NOT NULL)
SELECT tenant, table_name,
  coalesce(sum(amount), 0)::decimal(24, 2) AS input_amount,
  coalesce(sum(amount) FILTER (name IS NULL OR name = tenant), 0)::decimal(24, 2) AS kept_amount,
  coalesce(sum(amount) FILTER (name IS NULL), 0)::decimal(24, 2) AS shared_amount
FROM tenants CROSS JOIN amounts GROUP BY ALL
