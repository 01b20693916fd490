-- Rules linked to types but not to 'standard'.
SELECT DISTINCT l.rule_id FROM franchisestypes_lensesprices l WHERE NOT EXISTS (SELECT 1 FROM franchisestypes_lensesprices m WHERE m.rule_id = l.rule_id AND m.franchise_type = 'standard')
