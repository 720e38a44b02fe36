"""Row-level features computed from a single application, grouped by topic.

Existing models and reports depend on the feature names, so one formula may have several aliases and some
names end in Japanese words: ``kake`` is a product, ``waru`` a quotient, and ``hiku``, ``sabun`` and
``mainas`` are differences. The feature table deduplicates columns with identical values.
"""

import math
from itertools import combinations

from pyspark.sql import DataFrame

from riskloom.credit.schema import (
    AMOUNT_COLS,
    CLEAN_DAYS_EMPLOYED,
    CLEAN_DAYS_LAST_PHONE_CHANGE,
    EXTERNAL_SCORE_COLS,
    IS_UNEMPLOYED,
)
from riskloom.functions import rowwise
from riskloom.functions.binning import bin_by_edges
from riskloom.functions.days import expand_offsets, years
from riskloom.functions.rates import implied_rate, rate_proxy
from riskloom.functions.rowwise import time_decay, indicator, ratio, strict_mean
from riskloom.functions.sql import Sql, ident
from riskloom.functions.values import finite
from riskloom.operators.columns import columns_matching, with_columns
from riskloom.operators.feature_set import FeatureSet

INCOME, CREDIT, ANNUITY, GOODS = AMOUNT_COLS
BIRTH = "days_birth"
REGISTRATION = "days_registration"
ID_ISSUED = "days_id_publish"
# Features built on this column treat the unemployment sentinel as a number, making unemployed applicants outliers.
RAW_DAYS_EMPLOYED = "days_employed"
LOAN_TERM = ratio(CREDIT, ANNUITY)

# Age bin edges in years, and the weights for the weighted mean of the three external scores.
AGE_GROUP_EDGES = (0, 20, 30, 40, 50, 60, math.inf)
EXTERNAL_SCORE_WEIGHTS = (2, 3, 4)

INTEREST_FEATURES = ("interest_rate", "cnt_payment", "implied_rate")


def _alias_formula(formula: Sql, *names: str) -> dict[str, Sql]:
    return dict.fromkeys(names, formula)


def build_amount_ratio_features() -> FeatureSet:
    """Build affordability features: ratios and differences of income, credit, annuity and goods price."""
    return FeatureSet(
        {
            **_alias_formula(
                ratio(ANNUITY, CREDIT), "credit_annuity", "payment_rate", "credit_term"
            ),
            **_alias_formula(
                LOAN_TERM,
                "credit_annuity_ratio",
                "annuity_length_cr",
                "credit_to_annuity_ratio",
            ),
            "annuity_length_cr_2": f"{LOAN_TERM} * {LOAN_TERM}",
            **_alias_formula(
                ratio(CREDIT, GOODS),
                "credit_goods_price",
                "credit_goods_price_ratio",
                "credit_to_goods_ratio",
            ),
            **_alias_formula(
                ratio(ANNUITY, INCOME),
                "income_total_annuity",
                "annuity_income_perc",
                "annuity_income_percent",
                "annuity_to_income_ratio",
            ),
            **_alias_formula(
                ratio(INCOME, CREDIT),
                "income_total_credit",
                "income_to_credit_ratio",
                "income_credit_perc",
            ),
            **_alias_formula(
                ratio(CREDIT, INCOME), "credit_to_income_ratio", "credit_income_percent"
            ),
            "income_annuity_ratio": ratio(INCOME, ANNUITY),
            "goods_perc": ratio(GOODS, CREDIT),
            "goods_price_to_income_ratio": ratio(GOODS, INCOME),
            "down_payment": f"{GOODS} - {CREDIT}",
            "down_payment_ratio": ratio(f"{GOODS} - {CREDIT}", GOODS),
            "ratio_income_goods_hiku": f"{INCOME} - {GOODS}",
            **_alias_formula(f"{CREDIT} - {GOODS}", "kinri", "credit_goods_price_diff"),
        }
    )


def build_household_features() -> FeatureSet:
    """Build per-household-member amounts, social circle default ratios, and region and city rating features."""
    family_size_col = "cnt_fam_members"
    rating_cols = ["region_rating_client_w_city", "region_rating_client"]
    return FeatureSet(
        {
            "children_ratio": ratio("cnt_children", family_size_col),
            "annuity_per_person": ratio(ANNUITY, family_size_col),
            "income_per_child": ratio(INCOME, "cnt_children + 1"),
            **_alias_formula(
                ratio(INCOME, family_size_col),
                "income_per_family_member",
                "income_per_person",
            ),
            **_alias_formula(
                ratio(CREDIT, family_size_col),
                "credit_per_family_member",
                "credit_per_person",
            ),
            "social_circle_default_ratio": ratio(
                "def_30_cnt_social_circle", "obs_30_cnt_social_circle + 1"
            ),
            "social_circle_default_60_ratio": ratio(
                "def_60_cnt_social_circle", "obs_60_cnt_social_circle + 1"
            ),
            "region_rating_client_w_city_diff": " - ".join(rating_cols),
            "region_rating_client_w_city_max": rowwise.row_max(rating_cols),
        }
    )


def build_amount_time_features() -> FeatureSet:
    """Build features relating amounts to age, job tenure, and time since registration and ID issuance."""
    return FeatureSet(
        {
            "weighted_annuity": time_decay(ANNUITY, RAW_DAYS_EMPLOYED),
            **_alias_formula(
                time_decay(CREDIT, RAW_DAYS_EMPLOYED),
                "weighted_credit",
                "credit_per_employed_day",
            ),
            "income_per_employed_day": time_decay(INCOME, RAW_DAYS_EMPLOYED),
            "credit_to_birth_ratio": ratio(CREDIT, f"-{BIRTH}"),
            "credit_to_employed_ratio": ratio(CREDIT, f"-{RAW_DAYS_EMPLOYED}"),
            "income_to_birth_ratio": ratio(INCOME, f"-{BIRTH}"),
            "income_to_employed_ratio": ratio(INCOME, f"-{RAW_DAYS_EMPLOYED}"),
            "credit_year_id": ratio(CREDIT, years(ID_ISSUED)),
            "credit_year_registration": ratio(CREDIT, years(REGISTRATION)),
            "annuity_length_birth": f"{years(BIRTH)} + {LOAN_TERM}",
            "annuity_length_id_publish": ratio(LOAN_TERM, years(ID_ISSUED)),
        }
    )


def build_score_interaction_features() -> FeatureSet:
    """Build interactions of the external scores with each other, amounts and day offsets. Null scores propagate."""
    score_cols = dict(enumerate(EXTERNAL_SCORE_COLS, 1))
    formulas = {
        "ext_123_mean": strict_mean(EXTERNAL_SCORE_COLS),
        **_alias_formula(
            strict_mean(EXTERNAL_SCORE_COLS, EXTERNAL_SCORE_WEIGHTS),
            "ext_sources_weighted",
            "ext_source_1_2_3_weighted",
        ),
        "ext_source_prod": " * ".join(EXTERNAL_SCORE_COLS),
    }
    for (i, first), (j, second) in combinations(score_cols.items(), 2):
        formulas |= _alias_formula(
            strict_mean([first, second]), f"ext_{i}{j}_mean", f"ext_source_{i}_{j}_mean"
        )
        formulas |= _alias_formula(
            f"abs({first} - {second})", f"ext_{i}{j}_sabun", f"ext_source_{i}_{j}_diff"
        )
        formulas[f"app_{first}_{second}_kake"] = f"{first} * {second}"
    for offset in (BIRTH, RAW_DAYS_EMPLOYED):
        formulas |= {
            f"app_{score}_{offset}_waru": ratio(score, years(offset))
            for score in EXTERNAL_SCORE_COLS
        }
    formulas |= {
        f"{amount}_div_{score_cols[3]}": ratio(amount, score_cols[3])
        for amount in AMOUNT_COLS
    }
    return FeatureSet(formulas)


def build_score_stat_features() -> FeatureSet:
    """Build the mean, stddev, min and max of the non-null external scores, and each score's offset from min and max."""
    min_max_exprs = {
        "max": rowwise.row_max(EXTERNAL_SCORE_COLS),
        "min": rowwise.row_min(EXTERNAL_SCORE_COLS),
    }
    stddev_expr = rowwise.row_stddev(EXTERNAL_SCORE_COLS, "_score_mean")
    return FeatureSet(
        {
            **_alias_formula(
                "_score_mean",
                "ext_sources_mean",
                "app_ext_source_mean",
                "ext_source_mean",
            ),
            **{f"app_ext_source_{stat}": expr for stat, expr in min_max_exprs.items()},
            **_alias_formula(
                stddev_expr, "ext_sources_std", "app_ext_source_std", "ext_source_std"
            ),
            **{
                f"app_ext_source_{stat}_{i}": f"{expr} - {score}"
                for stat, expr in min_max_exprs.items()
                for i, score in enumerate(EXTERNAL_SCORE_COLS, 1)
            },
        },
        shared={"_score_mean": rowwise.row_mean(EXTERNAL_SCORE_COLS)},
    )


def build_age_tenure_features() -> FeatureSet:
    """Build day offsets converted to years, age bins, and tenure relative to age."""
    year_exprs = {
        offset.replace("days_", "year_"): years(offset)
        for offset in (BIRTH, REGISTRATION, ID_ISSUED, RAW_DAYS_EMPLOYED)
    }
    age = years(f"-{BIRTH}")
    return FeatureSet(
        {
            **year_exprs,
            **{f"{name}_2": f"{expr} * {expr}" for name, expr in year_exprs.items()},
            "age_int": f"bigint({age})",
            "age_years": f"abs(floor({years(BIRTH)}))",
            "age_range": bin_by_edges(age, AGE_GROUP_EDGES),
            "days_birth_365_own_car_age": f"{years(BIRTH)} - own_car_age",
            **_alias_formula(
                ratio(RAW_DAYS_EMPLOYED, BIRTH),
                "employed_to_birth_ratio",
                "days_employed_percent",
                "employed_birth_waru",
            ),
            **_alias_formula(
                ratio(CLEAN_DAYS_EMPLOYED, BIRTH),
                "days_employed_perc",
                "employment_ratio",
            ),
            "credit_history_length": f"{RAW_DAYS_EMPLOYED} - {BIRTH}",
            "credit_history_length_ratio": ratio(
                f"{RAW_DAYS_EMPLOYED} - {BIRTH}", BIRTH
            ),
            "employed_birth_mainas": f"{BIRTH} - {RAW_DAYS_EMPLOYED}",
            "employment_start_age": years(f"{BIRTH} - {CLEAN_DAYS_EMPLOYED}"),
            "registration_birth": ratio(REGISTRATION, BIRTH),
            "id_publish_birth": ratio(ID_ISSUED, BIRTH),
            "id_publish_registration_hiku": years(f"{REGISTRATION} - {ID_ISSUED}"),
            "id_publish_registration_kake": f"{years(REGISTRATION)} * {years(ID_ISSUED)}",
        }
    )


def build_day_offset_features() -> FeatureSet:
    """Build absolute values, ratios to age, differences and statistics of the five day offsets, excluding sentinels."""
    offsets = {
        BIRTH: BIRTH,
        "days_employed": "_days_in_job",
        REGISTRATION: REGISTRATION,
        ID_ISSUED: ID_ISSUED,
        "days_last_phone_change": "_days_with_phone",
    }
    offset_cols = list(offsets.values())
    return FeatureSet(
        {
            **expand_offsets(offsets, BIRTH, "birth"),
            "phone_change_year": f"floor({years('abs(_days_with_phone)')})",
            "registration_to_phone_change": f"_days_with_phone - {REGISTRATION}",
            "id_publish_to_phone_change": f"_days_with_phone - {ID_ISSUED}",
            "days_mean": "_days_mean",
            "days_std": rowwise.row_stddev(offset_cols, "_days_mean"),
            "days_min": rowwise.row_min(offset_cols),
            "days_max": rowwise.row_max(offset_cols),
        },
        shared={
            "_days_in_job": CLEAN_DAYS_EMPLOYED,
            "_days_with_phone": CLEAN_DAYS_LAST_PHONE_CHANGE,
            "_days_mean": rowwise.row_mean(
                [
                    BIRTH,
                    CLEAN_DAYS_EMPLOYED,
                    REGISTRATION,
                    ID_ISSUED,
                    CLEAN_DAYS_LAST_PHONE_CHANGE,
                ]
            ),
        },
    )


def indicators() -> FeatureSet:
    """Build non-null indicator flags. Despite the ``no_`` prefix, circle and bureau flags mean "at least one"."""
    circle_conditions = {
        f"no_{kind}_{days}l_circle": f"{kind}_{days}_cnt_social_circle >= 1"
        for kind in ("def", "obs")
        for days in (30, 60)
    }
    bureau_conditions = {
        f"no_bureau_{period}": f"amt_req_credit_bureau_{period} >= 1"
        for period in ("hour", "mon", "qrt", "year")
    }
    status_conditions = {
        "no_income_flag": f"{INCOME} = 0",
        "name_family_status_married": "name_family_status = 'Married'",
        "name_family_status_single": "name_family_status = 'Single / not married'",
        "name_education_type_higher": "name_education_type = 'Higher education'",
    }
    flags = {
        name: indicator(condition)
        for name, condition in (
            circle_conditions | bureau_conditions | status_conditions
        ).items()
    }
    return FeatureSet(flags | {"days_employed_anomaly": IS_UNEMPLOYED})


def build_flag_stat_features(cleaned_df: DataFrame) -> FeatureSet:
    """Build flag totals and the skewness and kurtosis of the document flags. Expects cleaned flag columns."""
    document_cols = [
        ident(name) for name in columns_matching(cleaned_df, containing="flag_doc")
    ]
    flag_exprs = [
        f"double({ident(name)})"
        for name in columns_matching(cleaned_df, containing="flag_")
    ]
    moment_args = (document_cols, "_document_mean", "_documents_known")
    return FeatureSet(
        {
            **_alias_formula(
                rowwise.row_sum(document_cols), "document_count", "total_documents"
            ),
            "document_submission_ratio": ratio(
                rowwise.row_sum(document_cols), str(len(document_cols))
            ),
            "document_skew": _round_to_nine_decimals(
                rowwise.row_skewness(*moment_args)
            ),
            "document_kurtosis": _round_to_nine_decimals(
                rowwise.row_kurtosis(*moment_args)
            ),
            "total_flags": f"double({rowwise.row_sum(flag_exprs)})",
        },
        shared={
            "_document_mean": rowwise.row_mean(document_cols),
            "_documents_known": rowwise.row_count(document_cols),
        },
    )


def build_all_row_features(cleaned_df: DataFrame) -> FeatureSet:
    """Combine all feature sets in this module. Expects cleaned flag columns."""
    amount_features = (
        build_amount_ratio_features()
        | build_household_features()
        | build_amount_time_features()
    )
    time_features = build_age_tenure_features() | build_day_offset_features()
    return (
        amount_features
        | build_score_interaction_features()
        | build_score_stat_features()
        | time_features
        | indicators()
        | build_flag_stat_features(cleaned_df)
    )


def with_interest_rates(applications: DataFrame) -> DataFrame:
    """Add approximate and implied interest rates. A missing payment count falls back to the loan term."""
    term = finite(LOAN_TERM)
    payment_count = (
        f"coalesce(cnt_payment, {term})"
        if "cnt_payment" in applications.columns
        else term
    )
    imputed_df = with_columns(
        applications,
        {"interest_rate": finite(rate_proxy(term)), "cnt_payment": payment_count},
    )
    return imputed_df.withColumn(
        "implied_rate", implied_rate(ratio(ANNUITY, CREDIT), "cnt_payment")
    )


def _round_to_nine_decimals(expr: Sql) -> Sql:
    """Round in floating point, avoiding the per-row decimal string conversion in Spark's ``round``."""
    return f"(rint(({expr}) * 1e9) / 1e9 + 0D)"
