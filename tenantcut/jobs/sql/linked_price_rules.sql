-- Linked rule ids with their link-row counts.
SELECT rule_id, count(*) AS links FROM franchisestypes_lensesprices GROUP BY rule_id
