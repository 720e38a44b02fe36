"""Loan application schema, column groups and sentinel values."""

from pyspark.sql import DataFrame

from riskloom.functions.values import null_if_sentinel
from riskloom.operators.columns import BOOLEAN_TYPES, NUMERIC_TYPES, columns_of_type

ID_COL = "sk_id_curr"
LABEL_COL = "target"
IS_LABELLED = f"{LABEL_COL} IS NOT NULL"

CATEGORICAL_COLS = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "organization_type",
)
EXTERNAL_SCORE_COLS = ("ext_source_1", "ext_source_2", "ext_source_3")
AMOUNT_COLS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
REQUIRED_COLS = (ID_COL, "days_birth", "days_registration")

# Sentinel values that branches enter for an unemployed applicant and for an unknown last phone change date.
DAYS_EMPLOYED_SENTINEL = 365243
PHONE_CHANGE_SENTINEL = 0

IS_UNEMPLOYED = f"days_employed <=> {DAYS_EMPLOYED_SENTINEL}"
CLEAN_DAYS_EMPLOYED = null_if_sentinel("days_employed", DAYS_EMPLOYED_SENTINEL)
CLEAN_DAYS_LAST_PHONE_CHANGE = null_if_sentinel(
    "days_last_phone_change", PHONE_CHANGE_SENTINEL
)

APPLICATION_SCHEMA = """
    sk_id_curr bigint, target int,
    name_contract_type string, code_gender string, name_income_type string, name_education_type string,
    name_family_status string, organization_type string,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    cnt_payment double, ext_source_1 double, ext_source_2 double, ext_source_3 double,
    days_birth bigint, days_employed bigint, days_registration double, days_id_publish bigint,
    days_last_phone_change double, own_car_age double, cnt_children bigint, cnt_fam_members double,
    region_rating_client bigint, region_rating_client_w_city bigint,
    obs_30_cnt_social_circle double, def_30_cnt_social_circle double,
    obs_60_cnt_social_circle double, def_60_cnt_social_circle double,
    amt_req_credit_bureau_hour double, amt_req_credit_bureau_mon double,
    amt_req_credit_bureau_qrt double, amt_req_credit_bureau_year double,
    flag_mobil int, flag_work_phone int, flag_email int, flag_own_car string, flag_own_home string,
    flag_document_1 int, flag_document_2 int, flag_document_3 int, flag_document_4 int,
    flag_document_5 int, flag_document_6 int, flag_document_7 int, flag_document_8 int
"""
FEED_SCHEMA = (
    f"feed_id bigint, sent_at timestamp, received_at timestamp, {APPLICATION_SCHEMA}"
)


def get_numeric_feature_cols(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the id and label."""
    return columns_of_type(df, NUMERIC_TYPES, exclude=(ID_COL, LABEL_COL))


def get_model_feature_cols(df: DataFrame) -> list[str]:
    """Return the numeric and boolean column names, excluding the id and label."""
    return columns_of_type(
        df, NUMERIC_TYPES + BOOLEAN_TYPES, exclude=(ID_COL, LABEL_COL)
    )
