-- Kept lens price rules for every tenant type.
SELECT t.type AS franchise_type, x.* FROM (SELECT DISTINCT type FROM franchise WHERE type IS NOT NULL) t, lensesprices x WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = t.type))
