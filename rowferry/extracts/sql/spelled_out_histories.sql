SELECT t_visit_id, entry_no, translate(visit_primary_symptom_current_illness, '''"', '  ')
    .replace('&', ' and ').replace('<', 'น้อยกว่า').replace('>', 'มากกว่า') AS hpi_text
FROM visit_symptoms
