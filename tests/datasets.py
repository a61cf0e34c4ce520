"""Small synthetic test tables with an injected fraud signal and every data quality issue the jobs must handle."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.config import BoostParams, FeatureSpec, build_config_document
from cardsift.schema import CSV_SCHEMA, FEATURES

NAN, INF = float("nan"), float("inf")
SIGNAL_FEATURES = ("v2", "v5", "v9")
CSV_HEADER = ",".join(CSV_SCHEMA.names)

_ID_FIELDS = [
    ("txn_id", pa.int64()),
    ("merchant_id", pa.int64()),
    ("txn_at", pa.timestamp("us")),
]
_FEATURE_FIELDS = [(name, pa.float64()) for name in FEATURES]
_LABEL = ("fraud_class", pa.int32())
_SCORE = ("probability_one", pa.float64())
_RECEIVED_AT_FIELD = ("received_at", pa.timestamp("us"))
_LABELLED_SCHEMA = pa.schema(
    [*_ID_FIELDS, ("batch_date", pa.date32()), *_FEATURE_FIELDS, _LABEL]
)
SCHEMAS = {
    "card_txns": _LABELLED_SCHEMA,
    "txn_feed": _LABELLED_SCHEMA,
    "pending_txns": pa.schema([*_ID_FIELDS, _RECEIVED_AT_FIELD, *_FEATURE_FIELDS]),
    "txn_csv_lines": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
    ),
    "scored_txns": pa.schema(
        [
            *_ID_FIELDS,
            _RECEIVED_AT_FIELD,
            ("amount", pa.float64()),
            _LABEL,
            ("prediction", pa.int32()),
            _SCORE,
        ]
    ),
    "fold_scores": pa.schema(
        [_ID_FIELDS[0], ("model_id", pa.int64()), ("fold", pa.int32()), _LABEL, _SCORE]
    ),
    "model_configs": pa.schema(
        [
            ("model_id", pa.int64()),
            ("model_name", pa.string()),
            ("config_json", pa.string()),
        ]
    ),
}


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Write all standard tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def read_valid_txns_pandas(data_dir: str, finite: bool = False) -> pd.DataFrame:
    """Return valid, deduplicated transactions with no missing features."""
    txns_pdf = (
        read_pandas(data_dir, "card_txns")
        .drop_duplicates("txn_id")
        .dropna(subset=list(FEATURES))
    )
    txns_pdf = txns_pdf[(txns_pdf.amount >= 0) & txns_pdf.fraud_class.isin([0, 1])]
    return (
        txns_pdf[np.isfinite(txns_pdf[list(FEATURES)]).all(axis=1)]
        if finite
        else txns_pdf
    )


def day(offset: int) -> date:
    return date(2025, 3, 3) + timedelta(offset)


def make_txn(txn_id: int, **changes) -> dict:
    """Build a valid transaction seeded by its id. About one in seven is fraud, which shifts ``SIGNAL_FEATURES``."""
    rng = random.Random(txn_id)
    is_fraud = int(rng.random() < 0.15)
    elapsed = rng.randrange(20 * 86400)
    row = {
        name: round(rng.gauss(2.0 * is_fraud * (name in SIGNAL_FEATURES), 1.0), 2)
        for name in FEATURES
    }
    return {
        **row,
        "txn_id": txn_id,
        "merchant_id": rng.choice([1, 1, 1, 2, 3, None, 100 + txn_id % 40]),
        "txn_at": datetime(2025, 3, 3)
        + timedelta(seconds=elapsed, microseconds=txn_id % 1000),
        "batch_date": day(elapsed // 86400 + 1),
        "received_at": datetime(2025, 4, 1),
        "elapsed_s": float(elapsed),
        "v27": 0.1,
        "v28": row["v28"] if rng.random() < 0.1 else rng.choice([0.0, -0.0]),
        "amount": round(rng.lognormvariate(3, 1.5), 2),
        "fraud_class": is_fraud,
        **changes,
    }


def make_txn_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, _LABELLED_SCHEMA))


_DEFECTS = [
    *(
        {"amount": amount}
        for amount in (None, NAN, INF, -INF, -0.0, 0.0, -3.5, 1.0, 10000.0)
    ),
    *({"fraud_class": label} for label in (None, -1, 2)),
    *({"v3": value} for value in (None, NAN, INF, -INF)),
    {"amount": None, "fraud_class": None},
    {"amount": -1.0, "fraud_class": 9},
    {"amount": INF, "fraud_class": 1},
    {"txn_at": None, "merchant_id": None},
    dict.fromkeys(FEATURES[:-1]),
]


def _make_dirty_rows(first_id: int) -> list[dict]:
    rows = [
        make_txn(first_id + offset, **defect) for offset, defect in enumerate(_DEFECTS)
    ]
    return rows + rows[::3]


def _make_history_rows() -> list[dict]:
    resubmitted = [
        {**make_txn(5), "txn_id": 2**62, "batch_date": day(0)},
        {**make_txn(6), "txn_id": -7},
    ]
    return [
        *map(make_txn, range(1200)),
        *_make_dirty_rows(2000),
        *resubmitted,
        *[make_txn(11)] * 600,
    ]


def _make_feed_rows() -> list[dict]:
    return [
        *(
            make_txn(txn_id, batch_date=day(30 + txn_id % 3))
            for txn_id in range(3000, 3300)
        ),
        *(
            {**row, "batch_date": day(31)}
            for row in _make_dirty_rows(2000) + _make_dirty_rows(4000)
        ),
        *[make_txn(1, batch_date=day(30))] * 150,
        make_txn(2, batch_date=day(30), amount=1.25),
        make_txn(2, batch_date=day(32), amount=1.25),
        make_txn(3, batch_date=day(30), amount=-1.0),
        make_txn(4, batch_date=day(30), amount=-1.0),
        make_txn(4, batch_date=day(31), v1=None),
        make_txn(7, batch_date=day(32), fraud_class=None),
        make_txn(7, batch_date=day(31), amount=9.0),
        make_txn(8, batch_date=day(-9), amount=8.0),
        make_txn(9, batch_date=day(30), v1=None, v2=1.0),
        make_txn(9, batch_date=day(31), v1=1.0, v2=None),
    ]


def make_csv_line(
    txn_id: int, names: list[str] = CSV_SCHEMA.names, **fields: str
) -> str:
    row = {**make_txn(txn_id), **fields}
    return ",".join("" if row[name] is None else str(row[name]) for name in names)


def _make_csv_line_rows() -> list[dict]:
    reversed_cols = CSV_SCHEMA.names[::-1]
    # Synthetic values and lines, deliberately malformed.
    amounts = [
        "",
        "1e+05",
        "NaN",
        '"2.5"',
        '""',
        "+.5",
        "5.",
        " 5",
        "5d",
        "nan",
        "Infinity",
        "€7",
        "١٢",
        '"',
        "5\r",
    ]
    labels = ['"1"', "+1", "1.0", "2147483647", "2147483648", '""1""']
    malformed_lines = [
        "",
        "   ",
        "\t",
        CSV_HEADER,
        "1,2,3",
        make_csv_line(1) + ",",
        "," * 32,
        "export failed " * 900,
    ]
    files = [
        [
            CSV_HEADER,
            *map(make_csv_line, range(40)),
            *(make_csv_line(1, amount=text) for text in amounts),
            *malformed_lines,
        ],
        [
            ",".join(f'"{name.title()}"' for name in CSV_SCHEMA.names),
            *(make_csv_line(2, fraud_class=label) for label in labels),
        ],
        [
            ",".join(reversed_cols),
            make_csv_line(3, reversed_cols),
            make_csv_line(4, reversed_cols, v1="x", v9="y"),
        ],
        [
            CSV_HEADER,
            make_csv_line(5, merchant_id=str(2**63 - 1)),
            make_csv_line(5, merchant_id=str(2**63)),
        ],
        [CSV_HEADER + ",Channel,Channel", make_csv_line(6) + ",web,shop", ""],
        [CSV_HEADER.replace("v2,", "v1,"), make_csv_line(7)],
        [CSV_HEADER],
        ["", CSV_HEADER, make_csv_line(8)],
    ]
    return [
        {"file_id": file_id, "line_no": 3 * line_index - file_id, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_index, text in enumerate(lines)
    ]


def _simulate_score(row: dict, noise_std: float, rng: random.Random) -> float:
    return float(
        1
        / (
            1
            + np.exp(
                4 - sum(row[name] for name in SIGNAL_FEATURES) - rng.gauss(0, noise_std)
            )
        )
    )


def _make_prediction_log_rows() -> list[dict]:
    rng = random.Random(1)
    rows = [make_txn(txn_id) for txn_id in range(5000, 5900)]
    for i, row in enumerate(rows):
        score = _simulate_score(row, 1.0, rng) if i % 3 else 0.001
        row.update(probability_one=score, prediction=int(score > 0.5))
    defects = [
        *(
            {"probability_one": score}
            for score in (None, NAN, INF, -1.0, 1.5, 0.0, -0.0, 0.5, 1.0, 1.0, 5e-324)
        ),
        *({"fraud_class": label, "prediction": label} for label in (None, 2)),
        {"prediction": None},
        {"txn_at": None},
        {"merchant_id": 999, "fraud_class": None},
    ]
    for row, defect in zip(rows, defects):
        row.update(defect)
    return rows + rows[:60]


def _make_fold_score_rows() -> list[dict]:
    rng, rows = random.Random(2), []
    for row in map(make_txn, range(6000, 6150)):
        best_model_score = _simulate_score(row, 0.5, rng)
        scores = {
            1: _simulate_score(row, 0.0, rng),
            2: float(_simulate_score(row, 2.0, rng) > 0.5),
            3: round(_simulate_score(row, 3.0, rng), 1),
            4: None if row["txn_id"] % 5 == 2 else _simulate_score(row, 2.0, rng),
            5: best_model_score,
            6: best_model_score,
            7: rng.choice([None, NAN, -1.0]),
            8: None if row["fraud_class"] else 0.5,
            9: 0.25 + 1e-9 * _simulate_score(row, 3.0, rng),
            99: 0.5,
        }
        rows += [
            {
                **row,
                "model_id": model_id,
                "fold": row["txn_id"] % 5,
                "probability_one": score,
            }
            for model_id, score in scores.items()
        ]
    return rows


def _make_model_config_rows() -> list[dict]:
    base_config = build_config_document(
        FeatureSpec(), BoostParams(n_estimators=12, max_depth=2, subsample=1), 1e6
    )

    def with_overrides(**sections) -> str:
        return json.dumps({**base_config, **sections})

    def with_preprocessing(scaled, passthrough) -> str:
        return with_overrides(
            preprocessing={"scaled_columns": scaled, "passthrough_columns": passthrough}
        )

    # Entries from the tenth onward are synthetic draft configs with deliberate errors.
    configs = [
        ("Logistic Regression", with_overrides(tuned_params={})),
        (
            "boosted trees",
            with_overrides(
                tuned_params={**base_config["tuned_params"], "n_estimators": "12"}
            ),
        ),
        ("Boosted Trees ", json.dumps(base_config)[:90]),
        ("Boosted Trees", with_overrides(tuned_params={})),
        ("setting", json.dumps(base_config, indent=2)),
        ("setting, run again", json.dumps(base_config)),
        ("no scores", json.dumps(base_config)),
        ("Boosted Trees", json.dumps(base_config)),
        (None, None),
        ("list", "[1]"),
        ("two objects", "{} {}"),
        ("empty text", ""),
        ("number as target", with_overrides(target_column=1)),
        ("no lists", with_preprocessing("amount", {"v1": 1})),
        ("list in a string", with_preprocessing('["amount"]', None)),
        ("wrong case", with_preprocessing(["Amount"], [])),
        ("null as name", with_preprocessing(["amount"], [None])),
        ("number as name", with_preprocessing(["amount"], [3, ["v1"]])),
        ("target as feature", with_preprocessing(["amount"], ["fraud_class"])),
        ("léger", with_preprocessing(7, ["v3", "v1"])),
    ]
    return [
        {"model_id": i, "model_name": name, "config_json": text}
        for i, (name, text) in enumerate(configs, 1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    tables = {
        "card_txns": _make_history_rows(),
        "txn_feed": _make_feed_rows(),
        "pending_txns": [
            *map(make_txn, range(3000, 3300)),
            *_make_dirty_rows(4000),
            *[make_txn(3001)] * 150,
        ],
        "txn_csv_lines": _make_csv_line_rows(),
        "scored_txns": _make_prediction_log_rows(),
        "fold_scores": _make_fold_score_rows(),
        "model_configs": _make_model_config_rows(),
    }
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    return tables
