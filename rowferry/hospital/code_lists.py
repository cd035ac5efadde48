"""Code lookups used by the recipes, each defined by its table, key column and value column."""

from rowferry.operators.lookups import TableLookup

SOURCE_LOOKUPS = {
    "prefix": TableLookup(
        "f_patient_prefix", "f_patient_prefix_id", "patient_prefix_description"
    ),
    "citizenship": TableLookup(
        "b_map_rp1853_nation", "f_patient_nation_id", "r_rp1853_nation_id"
    ),
    "nationality": TableLookup(
        "f_patient_nation", "f_patient_nation_id", "r_rp1853_nation_id"
    ),
    "blood_group": TableLookup(
        "f_patient_blood_group",
        "f_patient_blood_group_id",
        "patient_blood_group_description",
    ),
    "marriage": TableLookup(
        "f_patient_marriage_status",
        "f_patient_marriage_status_id",
        "r_rp1853_marriage_id",
    ),
    "religion": TableLookup(
        "f_patient_religion", "f_patient_religion_id", "f_patient_religion_id"
    ),
    "contract": TableLookup("b_contract", "b_contract_id", "contract_description"),
    "item_group": TableLookup(
        "b_item_subgroup", "b_item_subgroup_id", "f_item_group_id"
    ),
    "item_name": TableLookup("b_item", "b_item_id", "item_common_name"),
    "item_lab_type": TableLookup("b_item", "b_item_id", "f_item_lab_type_id"),
    "lab_set": TableLookup("b_item_lab_set", "b_item_id", "b_item_lab_set_id"),
    "result_item": TableLookup(
        "b_item_lab_result", "b_item_lab_result_id", "b_item_id"
    ),
    "result_name": TableLookup(
        "b_item_lab_result", "b_item_lab_result_id", "item_lab_result_name"
    ),
    "instruction_number": TableLookup(
        "b_item_drug_instruction",
        "b_item_drug_instruction_id",
        "item_drug_instruction_number",
    ),
    "instruction_text": TableLookup(
        "b_item_drug_instruction",
        "b_item_drug_instruction_id",
        "item_drug_instruction_description",
    ),
    "uom_number": TableLookup(
        "b_item_drug_uom", "b_item_drug_uom_id", "item_drug_uom_number"
    ),
    "uom_text": TableLookup(
        "b_item_drug_uom", "b_item_drug_uom_id", "item_drug_uom_description"
    ),
    "frequency_number": TableLookup(
        "b_item_drug_frequency",
        "b_item_drug_frequency_id",
        "item_drug_frequency_number",
    ),
    "frequency_text": TableLookup(
        "b_item_drug_frequency",
        "b_item_drug_frequency_id",
        "item_drug_frequency_description",
    ),
}

TARGET_LOOKUPS = {
    "doctor": TableLookup("doctor", "oldcode", "code"),
    "officer": TableLookup("officer", "officer_doctor_code", "officer_login_name"),
    "depcode": TableLookup("kskdepartment", "oldcode", "depcode"),
    "spclty": TableLookup("kskdepartment", "oldcode", "spclty"),
    "pttype": TableLookup("pttype", "hos_guid", "pttype"),
    "clinic": TableLookup("clinic", "oldcode", "clinic"),
    "ward": TableLookup("ward", "hos_guid", "ward"),
    "ovstist": TableLookup("ovstist", "hos_guid", "ovstist"),
    "ovstost": TableLookup("ovstost", "hos_guid", "ovstost"),
    "icode": TableLookup("s_drugitems", "oldcode", "icode"),
    "income": TableLookup("s_drugitems", "oldcode", "income"),
    "lab_items": TableLookup("lab_items", "hos_guid", "lab_items_code"),
}

# Maps a staff ID to a doctor code, then the doctor code to a login name.
LOGIN_LOOKUP_CHAIN = ("doctor", "officer")

# Lookups against rows loaded by other recipes.
ADMISSION_WARD_LOOKUP = TableLookup("ipt", "hos_guid", "ward")
ORDER_BATCH_LOOKUP = TableLookup("ipt_order_no", "oldcode", "order_no", separator=",")
USAGE_NUMBER_LOOKUP = TableLookup("drugusage", "hos_guid", "drugusage")
LAB_HEADER_LOOKUP = TableLookup("lab_head", "hos_guid", "lab_order_number")
