"""Table schemas for a hospital data directory. Small child tables are nested in their parent as arrays of structs."""

from rowferry.sources.spec import TableSpec

PERSONS = TableSpec(
    "t_person",
    key=["t_person_id"],
    schema="""
        t_person_id string, t_patient_id string, patient_hn string, person_firstname string,
        person_lastname string, person_pid string, person_dob date, f_sex_id string, f_prefix_id string,
        f_patient_occupation_id string, f_patient_education_type_id string, f_patient_nation_id string,
        f_patient_blood_group_id string, f_patient_marriage_status_id string, f_patient_religion_id string,
        father_person_id string, mother_person_id string,
        addresses array<struct<
            t_address_id string, house_no string, village_no string, sub_district_id string,
            district_id string, province_id string, postal_code string>>,
        deaths array<struct<death_active string, death_date_time timestamp_ntz>>
    """,
)

VISITS = TableSpec(
    "t_visit",
    key=["t_visit_id"],
    schema="""
        t_visit_id string, t_patient_id string, visit_guid string, visit_vn string, visit_hn string,
        visit_an string, f_visit_type_id string, f_visit_status_id string,
        visit_begin_visit_time timestamp_ntz, visit_begin_admit_date_time timestamp_ntz,
        visit_ipd_discharge_date_time timestamp_ntz, visit_dx string, visit_patient_self_doctor string,
        user_record_id string, b_visit_ward_id string, b_visit_office_id_refer_in string,
        b_visit_office_id_refer_out string, f_visit_service_type_id string,
        f_visit_opd_discharge_status_id string, f_visit_ipd_discharge_status_id string,
        f_visit_ipd_discharge_type_id string,
        services array<struct<b_service_point_id string, assign_date_time timestamp_ntz>>,
        queues array<struct<
            t_visit_queue_map_id string, b_visit_queue_setup_id string, visit_queue_map_queue string,
            visit_queue_map_active string>>,
        vital_signs array<struct<
            visit_vital_sign_blood_presure string, visit_vital_sign_weight string,
            visit_vital_sign_height string, visit_vital_sign_heart_rate string,
            visit_vital_sign_temperature string, visit_vital_sign_respiratory_rate string,
            visit_vital_sign_bmi string, visit_vital_sign_waistline_inch string, visit_vital_sign_note string>>,
        symptoms array<struct<
            t_visit_primary_symptom_id string, visit_primary_symptom_main_symptom string,
            visit_primary_symptom_current_illness string, user_record_id string,
            record_date_time timestamp_ntz>>,
        exams array<struct<visit_physical_exam_body string, visit_physical_exam_detail string>>,
        drgs array<struct<
            drg string, mdc string, rw string, wtlos string, ot string, adjrw string, err string, warn string>>
    """,
)

PAYMENTS = TableSpec(
    "t_visit_payment",
    key=["t_visit_payment_id"],
    schema="""
        t_visit_payment_id string, t_visit_id string, b_contract_id string, b_contract_plans_id string,
        visit_payment_active string, visit_payment_priority string, visit_payment_card_number string,
        visit_payment_card_issue_date string, visit_payment_card_expire_date string,
        visit_payment_main_hospital string, visit_payment_sub_hospital string,
        approvals array<struct<
            t_visit_govoffical_plan_id string, govoffical_type string, govoffical_number string>>
    """,
)

DIAGNOSES = TableSpec(
    "t_diag_icd10",
    key=["t_diag_icd10_id"],
    schema="""
        t_diag_icd10_id string, diag_icd10_vn string, diag_icd10_number string, f_diag_icd10_type_id string,
        diag_icd10_staff_doctor string, diag_icd10_active string
    """,
)

APPOINTMENTS = TableSpec(
    "t_patient_appointment",
    key=["t_patient_appointment_id"],
    schema="""
        t_patient_appointment_id string, t_patient_id string, visit_id_make_appointment string,
        record_date_time timestamp_ntz, patient_appointment_date date, patient_appointment_time string,
        patient_appointment_end_time string, patient_appointment_clinic string,
        patient_appointment_servicepoint string, patient_appointment_doctor string,
        patient_appointment_staff string, patient_appointment string, patient_appointment_status string,
        order_names array<string>
    """,
)

ORDERS = TableSpec(
    "t_order",
    key=["t_order_id"],
    schema="""
        t_order_id string, t_visit_id string, b_item_id string, b_item_subgroup_id string,
        f_order_status_id string, order_date_time timestamp_ntz, order_verify_date_time timestamp_ntz,
        order_staff_order string, order_service_point string, order_qty decimal(10,2),
        order_price decimal(12,2), order_cost decimal(12,2),
        drugs array<struct<
            order_drug_active string, order_drug_dose decimal(8,2), order_drug_caution string,
            b_item_drug_instruction_id string, b_item_drug_uom_id_use string,
            b_item_drug_frequency_id string>>,
        lab_numbers array<string>
    """,
)

LAB_RESULTS = TableSpec(
    "t_result_lab",
    schema="""
        t_order_id string, t_visit_id string, b_item_id string, b_item_lab_result_id string,
        result_lab_value string, result_lab_normal_flag string, result_lab_active string,
        default_values string, user_record_id string, record_date_time timestamp_ntz
    """,
)

BILLS = TableSpec(
    "t_billing",
    key=["t_billing_id"],
    schema="""
        t_billing_id string, billing_kind string, t_visit_id string, t_patient_id string, t_payment_id string,
        billing_receipt_number string, billing_amount decimal(12,2), billing_active string,
        user_record_id string, record_date_time timestamp_ntz, transaction_date date
    """,
)

# Source and target lookup tables, unioned into one table and identified by list name.
CODE_MAP = TableSpec(
    "code_map",
    schema="list_name string, match_value string, ret_value string, side string, origin string",
)

# One row per existing target row, projected to its key and reference columns.
LEDGER = TableSpec(
    "target_row",
    schema="""
        target_table string, key1 string, key2 string, row_id bigint, order_no bigint, row_code string,
        row_date date, amount decimal(14,2)
    """,
)

# The target's copy of the appointments table, which uses the source column names.
APPOINTMENT_COPY = TableSpec(
    "target_appointment",
    key=["t_patient_appointment_id"],
    schema="""
        t_patient_appointment_id string, t_patient_id string, record_date_time timestamp_ntz,
        patient_appointment_date date, patient_appointment_clinic string, patient_appointment_doctor string,
        patient_appointment string, patient_appointment_status int, confirmed string
    """,
)

# Rows rejected by the target in previous runs, with the database error message.
LOAD_ERRORS = TableSpec(
    "load_error",
    schema="run_id string, target_table string, row_key string, logged_at timestamp_ntz, message string",
)

# Schema shared by portal account requests and the target's copy of them.
_ACCOUNT_COLUMNS = """
    account_id bigint, t_patient_id string, phone_number string, login_name string, t_visit_id string,
    valid_from date, valid_to date
"""
ACCOUNTS = TableSpec("t_patient_account", key=["account_id"], schema=_ACCOUNT_COLUMNS)
ACCOUNT_COPY = TableSpec(
    "target_patient_account", key=["account_id"], schema=_ACCOUNT_COLUMNS
)

SOURCE_TABLES = (
    PERSONS,
    VISITS,
    PAYMENTS,
    DIAGNOSES,
    APPOINTMENTS,
    ORDERS,
    LAB_RESULTS,
    BILLS,
)
# The timestamp column used to partition each large table by date in a snapshot.
DATE_PARTITION_COLUMNS = {
    VISITS.name: "visit_begin_visit_time",
    APPOINTMENTS.name: "record_date_time",
    ORDERS.name: "order_date_time",
    BILLS.name: "record_date_time",
}
_OTHER_TABLES = (
    CODE_MAP,
    LEDGER,
    APPOINTMENT_COPY,
    LOAD_ERRORS,
    ACCOUNTS,
    ACCOUNT_COPY,
)
TABLES = {spec.name: spec for spec in (*SOURCE_TABLES, *_OTHER_TABLES)}
