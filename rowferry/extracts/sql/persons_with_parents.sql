SELECT p.t_person_id, father.person_firstname AS father_name, father.person_pid AS father_pid,
    mother.person_firstname AS mother_name, mother.person_pid AS mother_pid
FROM t_person p
LEFT JOIN t_person father ON father.t_person_id = p.father_person_id
LEFT JOIN t_person mother ON mother.t_person_id = p.mother_person_id
