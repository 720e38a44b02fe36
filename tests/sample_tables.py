"""Edge-case variants of the sample tables. All values injected here are synthetic test data."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Key columns per table (rows with the same key are duplicates), followed by the other non-nullable columns.
TABLE_KEYS = {
    "loan_applications": ["sk_id_curr"],
    "application_feed": ["feed_id"],
    "application_lines": ["file_name", "line_no"],
    "saved_features": ["sk_id_curr"],
    "side_features": ["file_name", "sk_id_curr"],
    "heldout_scores": ["run_name", "sk_id_curr"],
    "fold_predictions": ["sk_id_curr", "fold"],
    "score_template": ["sk_id_curr"],
    "search_trials": ["trial_id"],
    "trial_reports": ["trial_id", "fold"],
}
NON_NULLABLE_COLUMNS = {name for key in TABLE_KEYS.values() for name in key} | {
    "days_birth",
    "days_registration",
    "received_at",
    "line_text",
    "study_id",
    "trial_no",
    "n_folds",
    "width_1",
    "width_2",
    "learning_rate",
}
TABLES_WITH_DUPLICATES = (
    "application_feed",
    "side_features",
    "heldout_scores",
    "fold_predictions",
    "trial_reports",
)

SINGLE_APPLICANT_VALUES = {
    "days_birth": -15000,
    "days_registration": -4000.0,
    "days_id_publish": -2000,
    "days_employed": -900,
    "code_gender": "F",
    "name_education_type": "It's a \\ ${level}",
}
ZERO_VALUES = dict.fromkeys(
    (
        "amt_credit",
        "amt_annuity",
        "amt_income_total",
        "days_birth",
        "days_registration",
    ),
    0,
)

EDGE_CASE_LINES = {
    "headless.csv": [None, "1,2,3"],
    "only_header.csv": ["SK_ID_CURR,DAYS_BIRTH"],
    "0 odd.csv": [
        'Days_Birth,sk_id_curr,"DAYS_REGISTRATION",TARGET,ORGANIZATION_TYPE,NOTE',
        '-1,7,-.5,+1,"a ""b"", c","' + 'long, ""quoted"" ' * 3000 + '"',
        "-2,7,1e2,0,repeat,",
        "",
        '-3,8,3.,NA,"",x',
        "-4,9, 4,0,leading space in a number,",
        "-5.0,10,5,0,fraction in an integer,",
        "-6,99999999999999999999,6,0,id beyond 64 bits,",
        "-7,11,7d,0,type suffix,",
        "-8,12,Infinity,0,word,",
        "-9,13,9,3000000000,label beyond 32 bits,",
        "-10,14,10,0,too,many,fields",
        ",15,11,0,no birth day,",
    ],
}

Variant = Callable[[str, pa.Table], pa.Table]


def write_variant(source_dir: str, output_dir: Path, variant: Variant) -> str:
    for name in TABLE_KEYS:
        pq.write_table(
            variant(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def empty(name: str, table: pa.Table) -> pa.Table:
    return table.slice(0, 0)


def awkward(name: str, table: pa.Table) -> pa.Table:
    """Inject random nulls, zero divisors, all-null columns, and a hot key that holds a third of the rows."""
    if name == "application_lines":
        rows = [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for file_name, lines in EDGE_CASE_LINES.items()
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    rng = np.random.default_rng(5)
    table = table.filter(
        ~table.select(TABLE_KEYS[name]).to_pandas().duplicated().to_numpy()
    )
    for column in table.column_names:
        if column not in NON_NULLABLE_COLUMNS:
            null_fraction = 1 if column in ("own_car_age", "flag_document_8") else 0.08
            table = _overwrite(
                table, column, None, rng.random(len(table)) < null_fraction
            )
    if "days_birth" in table.column_names:
        for column, zero in ZERO_VALUES.items():
            table = _overwrite(table, column, zero, rng.random(len(table)) < 0.03)
        hot_key_mask = rng.random(len(table)) < 1 / 3
        for column, value in SINGLE_APPLICANT_VALUES.items():
            table = _overwrite(table, column, value, hot_key_mask)
    duplicate_indices = (
        [0] * (len(table) // 2) + list(range(0, len(table), 9))
        if name in TABLES_WITH_DUPLICATES
        else []
    )
    return table.take(rng.permutation([*range(len(table)), *duplicate_indices]))


def _overwrite(
    table: pa.Table, column: str, value: object, mask: np.ndarray
) -> pa.Table:
    replaced = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
    return table.set_column(table.column_names.index(column), column, replaced)
