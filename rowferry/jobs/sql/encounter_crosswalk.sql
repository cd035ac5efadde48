SELECT t_visit_id, vn, an, if(f_visit_type_id = '1', an, vn) AS encounter_no,
    count(vn) OVER (PARTITION BY vn) AS vn_visits, count(an) OVER (PARTITION BY an) AS an_visits,
    (
        SELECT rival.t_visit_id FROM visits rival WHERE rival.vn = visits.vn AND rival.f_visit_status_id <> '4'
        ORDER BY rival.visit_begin_visit_time DESC, rival.t_visit_id LIMIT 1
    ) AS kept_visit_id
FROM visits
