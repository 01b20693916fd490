-- Each repricing header's owner from its lines.
WITH n AS (SELECT g.reeval_id, f.name FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE f.name IS NOT NULL), c AS (SELECT reeval_id, count(DISTINCT name) AS k, min(name) AS nm FROM n GROUP BY reeval_id) SELECT r.id, CASE WHEN c.k = 1 THEN c.nm END AS owner, CASE WHEN c.k IS NULL THEN 'shared' WHEN c.k = 1 THEN 'owned' ELSE 'conflict' END AS status FROM reevaluation r LEFT JOIN c ON c.reeval_id = r.id
