import math
import sys

import pytest

from riskloom.credit.schema import ID_COL, LABEL_COL
from riskloom.plans.screening import screen_features
from riskloom.sources.tables import require_table
from tests.support import column, to_pandas, make_df


def test_side_features_are_cleaned_and_ranked_with_raw_columns(spark, tmp_path):
    raw_data = {
        ID_COL: [1, 2, 3, 4, 5],
        LABEL_COL: [0, 0, 1, 1, None],
        "note": [*"abcd", None],
        "flat": [7] * 5,
    }
    side_rows = [
        ("a.csv", 1, 0.0),
        ("a.csv", 1, 0.0),
        ("a.csv", 2, 0.0),
        ("a.csv", 3, math.inf),
        ("a.csv", 4, math.nan),
    ]
    side_rows += [
        ("a.csv", 99, sys.float_info.max),
        ("A.csv", 1, 0.0),
        ("A.csv", 5, sys.float_info.max),
    ]
    side_features_df = spark.createDataFrame(
        side_rows, f"file_name string, {ID_COL} bigint, feature_value double"
    )

    report = to_pandas(
        screen_features(
            make_df(spark, **raw_data), side_features_df, str(tmp_path), count=1
        ),
        "place",
    )
    assert report["column_name"].tolist() == ["side_a.csv", "side_A.csv", "flat"]
    assert report["is_extreme"].tolist() == [False, True, False]
    assert report["selected"].tolist() == [True, False, False]
    assert report["n_values"].tolist() == [2, 2, 5]
    assert report["max_value"].tolist() == pytest.approx(
        [0, 0.999 * sys.float_info.max, 7]
    )
    assert report["score"][[1, 3]].tolist() == pytest.approx([math.log(2), 0])

    cleaned_df = require_table(spark, f"{tmp_path}/cleaned").rows
    assert {name: column(cleaned_df, name, ID_COL) for name in raw_data} == raw_data
