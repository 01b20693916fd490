-- Repricings with lines in two or more tenants.
WITH n AS (SELECT g.reeval_id, f.name FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE f.name IS NOT NULL), g AS (SELECT reeval_id, name AS tenant, count(*) AS lines FROM n GROUP BY reeval_id, name) SELECT reeval_id, tenant, lines FROM g WHERE reeval_id IN (SELECT reeval_id FROM g GROUP BY reeval_id HAVING count(*) >= 2)
