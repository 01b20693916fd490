-- Repricing ids with a line in a foreign department.
SELECT DISTINCT g.reeval_id FROM reevaluationgoods g JOIN departments d ON g.dept_id = d.id JOIN franchise f ON d.franchise = f.id WHERE f.name <> 'Zarya Optics'
