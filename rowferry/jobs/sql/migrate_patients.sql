WITH chosen AS (
    SELECT DISTINCT ON (patient_hn) * FROM t_person
    WHERE t_patient_id IS NOT NULL AND regexp_full_match(patient_hn, '0*[1-9][0-9]{0,8}')
        AND NOT EXISTS (FROM target_row WHERE target_table = 'patient' AND key1 = patient_hn)
    ORDER BY t_patient_id, t_person_id
), mapped AS (
    SELECT p.patient_hn AS hn, p.t_patient_id AS oldcode,
        (SELECT value FROM codes WHERE list = 'prefix' AND code = p.f_prefix_id) AS pname,
        p.person_firstname AS fname, p.person_lastname AS lname, p.person_pid AS cid,
        p.person_dob AS birthday, p.f_sex_id AS sex,
        (SELECT value FROM codes WHERE list = 'blood_group' AND code = p.f_patient_blood_group_id) AS bloodgrp,
        (SELECT value FROM codes WHERE list = 'nationality' AND code = p.f_patient_nation_id) AS nationality,
        (SELECT value FROM codes WHERE list = 'marriage' AND code = p.f_patient_marriage_status_id) AS marrystatus,
        father.person_firstname AS fathername, father.person_pid AS father_cid,
        mother.person_lastname AS motherlname, mother.person_pid AS mother_cid,
        p.addresses[1].house_no AS addrpart,
        substr(p.addresses[1].province_id, 1, 2) AS chwpart,
        substr(p.addresses[1].district_id, 3, 2) AS amppart,
        substr(p.addresses[1].sub_district_id, 5, 2) AS tmbpart,
        if(p.deaths[1].death_active = '1', 'Y', 'N') AS death,
        p.deaths[1].death_date_time::DATE AS deathday
    FROM chosen p
    LEFT JOIN t_person father ON father.t_person_id = p.father_person_id
    LEFT JOIN t_person mother ON mother.t_person_id = p.mother_person_id
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped
