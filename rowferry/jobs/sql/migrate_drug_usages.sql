WITH coded AS (
    SELECT d.*, concat(
        (SELECT value FROM codes WHERE list = 'instruction_number' AND code = b_item_drug_instruction_id),
        order_drug_dose,
        (SELECT value FROM codes WHERE list = 'uom_number' AND code = b_item_drug_uom_id_use),
        (SELECT value FROM codes WHERE list = 'frequency_number' AND code = b_item_drug_frequency_id)
    ) AS usage_code
    FROM active_drugs d JOIN live_orders USING (t_order_id) JOIN t_visit USING (t_visit_id)
    WHERE year(order_date_time) = 2024
), chosen AS (
    SELECT DISTINCT ON (usage_key) *,
        concat(
            (SELECT value FROM codes WHERE list = 'instruction_text' AND code = b_item_drug_instruction_id),
            ' ', order_drug_dose, ' ',
            (SELECT value FROM codes WHERE list = 'uom_text' AND code = b_item_drug_uom_id_use)
        ) AS name1,
        (SELECT value FROM codes WHERE list = 'frequency_text' AND code = b_item_drug_frequency_id) AS name2
    FROM coded
    WHERE usage_key <> '' AND usage_code <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'drugusage' AND key1 = usage_key)
    ORDER BY t_order_id, place
), mapped AS (
    SELECT usage_key AS hos_guid,
        printf(
            '%07d',
            coalesce((SELECT last_code FROM marks WHERE target_table = 'drugusage'), 0)
                + row_number() OVER (ORDER BY usage_key)
        ) AS drugusage,
        usage_code AS code, name1, name2, concat(name1, ' ', name2) AS shortlist,
        order_drug_caution AS common_name, order_drug_dose AS opi_dose
    FROM chosen
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
