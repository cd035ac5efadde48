SELECT t_order_id, usage_key, concat(
    (SELECT value FROM codes WHERE list = 'instruction_text' AND code = b_item_drug_instruction_id), ' ',
    order_drug_dose, ' ',
    (SELECT value FROM codes WHERE list = 'uom_text' AND code = b_item_drug_uom_id_use), ' ',
    (SELECT value FROM codes WHERE list = 'frequency_text' AND code = b_item_drug_frequency_id)
) AS label
FROM active_drugs JOIN live_orders USING (t_order_id) JOIN t_visit USING (t_visit_id)
