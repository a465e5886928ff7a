"""Declared schemas of the source tables. IDs and codes are strings to preserve leading zeros."""

# The insurer's 0/1 risk flags, in source order.
CONDITION_FLAGS = (
    "chronic",
    "cardiovascular",
    "hypertension",
    "diabetes",
    "renal",
    "dyslipidemia",
    "autoimmune",
    "coagulation",
    "asthma",
    "copd",
    "cervical_cancer",
    "breast_cancer",
    "hiv",
    "prenatal",
    "rce",
    "fragile_newborn",
    "oxygen",
    "suspected_abuse",
    "tb",
    "obesity",
    "top_risk",
    "home_care",
    "transferred",
)

SCHEMAS = {
    "encounters": """
        encounter_id bigint, ts timestamp_ntz, order_no string, site_code string, member_id string, sex string,
        birth_date date, age_years string, age_months string, age_days string, provider_id string,
        provider_name string, service_code string, procedure_code string, diagnosis string, remark string,
        loaded_at timestamp_ntz""",
    "members": f"""
        row_id bigint, period date, member_id string, id_type string, first_name string, last_name string, sex string,
        birth_date date, age int, site_code string, phone string, mobile string, email string,
        {", ".join(f"{flag} int" for flag in CONDITION_FLAGS)}""",
    "staff": """
        staff_id bigint, provider_id string, first_names string, last_names string, state string, site string,
        title string, hired_on date, left_on date, email string, children string, salary bigint""",
    "sites": """
        site_code string, site_name string, roster_name string, is_main boolean,
        population_history array<struct<period: date, headcount: bigint>>""",
    "code_lists": "list_name string, code string, caption string, amount bigint",
    "lab_results": """
        order_no string, member_id string, panel string, test_name string, result string, unit string, ref_min string,
        ref_max string, pathology string, entered_at timestamp_ntz, validated_at timestamp_ntz,
        inserted_at timestamp_ntz, authorization_no string, provider_name string, remark string""",
    "lab_lines": """
        line_id bigint, file_date date, order_no string, authorization_no string, member_id string, sex string,
        birth_date string, age_text string, entered_at string, site string, diagnosis_text string, provider_id string,
        provider_name string, test_code string, test_name string, result string""",
    "authorizations": """
        authorization_no string, member_id string, service_code string, diagnosis string, printed_at timestamp_ntz,
        expires_at timestamp_ntz, referrer_id string, referrer_name string, quantity int, site_code string,
        age_text string, sex string""",
    "hospital_events": """
        kind string, member_id string, event_no string, authorized_at timestamp_ntz, admitted_at timestamp_ntz,
        discharged_at timestamp_ntz, diagnosis string, stay_days int, icu_days int, step_down_days int,
        loaded_at timestamp_ntz""",
    "dental_records": """
        kind string, detail_id bigint, visit_key string, member_id string, provider_id string, visit_date date,
        site_code string, controlled string, procedure_code string, starts_s int, ends_s int""",
    "feed_records": "record_id bigint, feed string, payload string",
    "landed_files": "file_path string, file_bytes binary",
    "lab_files": "file_path string, file_bytes binary",
}
