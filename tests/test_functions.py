import math

import numpy as np
import pandas as pd
import pytest
from riskloom.functions import rowwise, values
from riskloom.functions.sql import ident, literal
from tests.support import assert_close, column, to_pandas, make_df


def evaluate(spark, expr: str, inputs: list) -> list:
    return column(
        make_df(spark, id=range(len(inputs)), x=inputs).selectExpr(
            "id", f"{expr} AS y"
        ),
        "y",
    )


def test_sql_literals_round_trip_exactly(spark):
    constants = [
        "",
        "it's",
        "a\\b",
        "${system:user.dir}",
        "two\nlines",
        "工房",
        -0.1,
        5e-324,
        1.7e308,
        -math.inf,
    ]
    constants += [-(2**63), 7, True, None]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_ident_escapes_special_characters(spark):
    name = "a.b `c` - d"
    assert (
        make_df(spark, **{name: [3]}).selectExpr(f"{ident(name)} + 1").first()[0] == 4
    )


def test_rowwise_statistics_match_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(0, 3, (400, 6)) * 0.1, columns=list("abcdef"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.4)
    cols = list(pdf)
    mean = rowwise.row_mean(cols)
    count = rowwise.row_count(cols)
    exprs = {
        "sum": rowwise.row_sum(cols),
        "mean": mean,
        "min": rowwise.row_min(cols),
        "max": rowwise.row_max(cols),
        "std": rowwise.row_stddev(cols, mean),
        "skew": rowwise.row_skewness(cols, mean, count),
        "kurt": rowwise.row_kurtosis(cols, mean, count),
    }
    df = make_df(spark, id=pdf.index, **pdf)
    result = to_pandas(
        df.selectExpr("id", *(f"{sql} AS {name}" for name, sql in exprs.items())), "id"
    )
    for name in exprs:
        assert_close(result[name], getattr(pdf, name)(axis=1))
