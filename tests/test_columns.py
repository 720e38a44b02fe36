import math

import pyarrow as pa

from riskloom.operators import columns
from riskloom.operators.feature_set import FeatureSet
from tests.support import column, make_df


def test_selects_columns_by_type_and_name(spark):
    df = make_df(spark, id=[1], FLAG_A=[True], has_flag_b=[0.5], text=["x"])
    assert columns.columns_of_type(
        df, columns.NUMERIC_TYPES + columns.BOOLEAN_TYPES, exclude=["id"]
    ) == ["FLAG_A", "has_flag_b"]
    assert columns.columns_matching(df, containing="flag_") == ["FLAG_A", "has_flag_b"]
    assert columns.columns_matching(df, prefix="flag_") == ["FLAG_A"]


def test_with_columns_preserves_order_and_evaluates_against_original_values(spark):
    result = columns.with_columns(
        make_df(spark, a=[1], b=[2]), {"c": "a + b", "a": "b", "b": "a"}
    )
    assert result.first().asDict() == {"a": 2, "b": 1, "c": 3}
    assert result.columns == ["a", "b", "c"]


def test_casts_booleans_to_int_and_fills_nulls_with_constant(spark):
    df = columns.booleans_to_int(make_df(spark, id=[1, 2, 3], flag=[True, False, None]))
    assert column(columns.fill_constant(df, ["flag"], -999), "flag") == [1, 0, -999]


def test_drop_duplicate_columns_keeps_first_occurrence(spark, caplog):
    df = spark.range(1).selectExpr("1 AS a", "2 AS b", "3 AS A", "4 AS b")
    assert columns.drop_duplicate_columns(df).first().asDict() == {"a": 1, "b": 2}
    assert caplog.text.count("more than once") == 2


def test_union_by_name_aligns_columns_and_keeps_duplicate_rows(spark):
    train_df = make_df(spark, id=[1, 1], label=[0, 0])
    test_df = make_df(spark, note=["x"], id=[2])
    assert sorted(map(tuple, columns.union_by_name([train_df, test_df]).collect())) == [
        (1, 0, None),
        (1, 0, None),
        (2, None, "x"),
    ]


def test_unpivot_nulls_non_finite_values_and_is_empty_without_columns(spark):
    df = make_df(spark, id=[1], a=[math.inf], b=pa.array([None], pa.bool_()), c=[True])
    assert column(
        columns.unpivot_numeric(df, ["a", "b", "c"]), "value", "column_no"
    ) == [None, None, 1]
    assert columns.unpivot_numeric(df, [], ["id"]).count() == 0


def test_feature_set_drops_shared_columns_and_returns_null_on_overflow(spark):
    features = FeatureSet(
        {"big": "twice * 1e308", "same": "twice * 1e308"}, shared={"twice": "2 * x"}
    )
    result = features.add_to(make_df(spark, id=[1, 2], x=[0.25, 4.0]))
    assert result.columns == ["id", "x", "big", "same"]
    assert column(result, "same") == [5e307, None]
    assert features.synonyms == {"same": "big"}
