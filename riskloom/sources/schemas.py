"""Schemas of the raw lending tables."""

_APPLICATION_SCHEMA = """
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string, name_income_type string,
    name_education_type string, name_family_status string, name_housing_type string, occupation_type string,
    organization_type string, wall_material string, segment string, cnt_children int, cnt_fam_members double,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double, days_birth int,
    days_employed int, days_registration double, days_id_publish int, days_last_phone_change double, own_car_age double,
    region_population double, region_rating int, hour_appr_process_start int, ext_source_1 double, ext_source_2 double,
    ext_source_3 double, building_area double, building_floors double, building_age double, building_yard double,
    building_parking double, cnt_circle_seen double, cnt_circle_default double, cnt_enquiries_month double,
    cnt_enquiries_year double, flag_mobile int, flag_email int, flag_address_mismatch int, flag_document_1 int,
    flag_document_2 int, flag_document_3 int
"""

SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_SCHEMA}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_SCHEMA}",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string, credit_type string,
        days_credit int, credit_day_overdue int, days_credit_enddate double, days_enddate_fact double,
        amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_limit double, amt_credit_sum_overdue double, days_credit_update int, amt_annuity double
    """,
    "bureau_balance": "sk_id_bureau bigint, months_balance int, loan_state string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        name_loan_purpose string, code_reject_reason string, name_goods_category string, channel_type string,
        name_tariff string, name_companion string, name_seller_trade string, weekday_appr_process_start string,
        amt_annuity double, amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
        hour_appr_process_start int, rate_down_payment double, days_decision int, cnt_payment double,
        days_first_drawing double, days_first_due double, days_last_due_1st_version double, days_last_due double,
        days_termination double
    """,
    "pos_cash_balance": """
        sk_id_curr bigint, sk_id_prev bigint, months_balance int, cnt_instalment double, cnt_instalment_future double,
        sk_dpd int, sk_dpd_def int, loan_state string
    """,
    "installments_payments": """
        sk_id_curr bigint, sk_id_prev bigint, num_instalment_version double, num_instalment_number int,
        days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double
    """,
    "credit_card_balance": """
        sk_id_curr bigint, sk_id_prev bigint, months_balance int, amt_balance double, card_limit double,
        amt_drawings double, cnt_drawings int, amt_min_due double, amt_payment double, sk_dpd int, sk_dpd_def int,
        loan_state string
    """,
    "user_behaviour_pay_status": """
        sk_id_curr bigint, pay_score double, autopay_share double, cnt_reminders double, days_last_contact double
    """,
}

# Strings treated as null in CSV files.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
