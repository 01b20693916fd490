-- Lens price rules kept for type 'standard'.
SELECT x.* FROM lensesprices x WHERE (NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id) OR EXISTS (SELECT 1 FROM franchisestypes_lensesprices l WHERE l.rule_id = x.id AND l.franchise_type = 'standard'))
