-- The copy of reevaluation for 'Zarya Optics' (application name = tenant name).
SELECT x.* FROM reevaluation x WHERE NOT EXISTS (SELECT 1 FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE g.reeval_id = x.id AND f.name <> 'Zarya Optics')
