"""Small test tables. All payments, files and messages, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.model import Model, Scaler
from txnrisk.schema import FEATURE_NAMES
from txnrisk.sources.tables import SCHEMAS, table_path
from txnrisk.workspace import small_table

HEADER = ",".join([*FEATURE_NAMES, "Class"])
# Daylight saving time starts the next day in the test time zone (02:00 jumps to 03:00).
START = datetime(2025, 3, 8)


def random_payments(
    n_rows: int, fraud_share: float = 0.15, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels spanning four days, with fraud rows shifted along a few components."""
    rng = np.random.default_rng(seed)
    labels = (rng.random(n_rows) < fraud_share).astype(int)
    features = rng.normal(size=(n_rows, 30))
    features[:, 1:5] += labels[:, None]
    features[:, 0] = rng.integers(4 * 86_400, size=n_rows)
    features[:, -1] = rng.lognormal(3 + labels, 1).round(2)
    return features.round(3), labels


def history_rows(features: np.ndarray, labels: Sequence[int | None]) -> list[tuple]:
    """Build `card_txns` rows with IDs starting at 1. A third of the rows belong to the first file."""
    return [
        (i + 1, 1 if i % 3 == 0 else 2 + i // 40, *row, label)
        for i, (row, label) in enumerate(
            zip(features.tolist(), np.asarray(labels).tolist())
        )
    ]


def make_history(
    spark: SparkSession, features: np.ndarray, labels: Sequence[int | None]
) -> DataFrame:
    return small_table(spark, history_rows(features, labels), SCHEMAS["card_txns"])


def make_amount_model(amount_threshold: float = 100.0, **fields) -> Model:
    """Build a model that flags a payment if and only if its amount exceeds `amount_threshold`."""
    return Model(
        Scaler(FEATURE_NAMES, (0.0,) * 30, (1.0,) * 30),
        (0.0,) * 29 + (1.0,),
        -amount_threshold,
        **fields,
    )


def csv_line(time_s: float, amount: float | str, label: str = "0") -> str:
    return ",".join([str(time_s), *["0.5"] * 28, str(amount), label])


def payload(time_s: float, amount: float, **overrides) -> bytes:
    return json.dumps(
        {
            **dict.fromkeys(FEATURE_NAMES, 0.5),
            "Time": time_s,
            "Amount": amount,
            **overrides,
        }
    ).encode()


def labelled_payloads(features: np.ndarray, labels: np.ndarray) -> list[bytes]:
    return [
        json.dumps(dict(zip([*FEATURE_NAMES, "Class"], row))).encode()
        for row in np.c_[features, labels].tolist()
    ]


def write_table(path: Path | str, name: str, rows: Sequence[tuple]) -> str:
    schema = StructType.fromDDL(SCHEMAS[name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return str(path)


def write_tables(folder: Path, tables: dict[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(table_path(str(folder), name), name, rows)
    return str(folder)


def _edge_case_history() -> list[tuple]:
    """Build history rows where a third duplicate one payment under both labels and some hold invalid values."""
    features, labels = random_payments(600)
    features[::3] = features[0]
    features[1::7, -1] = 1.0
    features[[4, 5, 7], -1] = -12.5, 0.0, 250_000.0
    features[20, 12], features[22, 13] = -1e10, 1e12
    features = features.astype(object)
    labels = labels.astype(object)
    features[[10, 11, 13, 13, 14], [0, 29, 5, 9, 29]] = (
        None,
        math.nan,
        math.inf,
        None,
        -math.inf,
    )
    labels[[16, 17, 19, 11]] = None, -1, 2, 9
    return history_rows(features, labels)[::-1]


def _edge_case_uploads(features: np.ndarray) -> tuple[list[tuple], list[tuple]]:
    valid_lines = [
        ",".join(map(str, [*row, i % 2])) for i, row in enumerate(features.tolist())
    ]
    edge_case_amounts = [
        "",
        " 7.5 ",
        '"8"',
        '"1,200.50"',
        "n/a",
        "NaN",
        "1e999",
        "1e3",
        "+.5",
        "5.",
        "1d",
        "0x10",
        "1.2.3",
    ]
    files = [
        [
            HEADER,
            *valid_lines[:90],
            valid_lines[0],
            "",
            "   ",
            None,
            HEADER,
            valid_lines[1][:40],
            valid_lines[2] + valid_lines[3],
        ],
        [HEADER, *(csv_line(5, amount) for amount in edge_case_amounts)],
        [
            HEADER,
            *(
                csv_line(6, 900, label)
                for label in ("1.0", '"1"', "-0", "2", "fraud", "")
            ),
        ],
        [
            "\N{BYTE ORDER MARK}" + HEADER.removesuffix(",Class"),
            *(line.rsplit(",", 1)[0] for line in valid_lines[90:110]),
        ],
        [
            ",".join(reversed(line.split(",")))
            for line in (HEADER, *valid_lines[110:130])
        ],
        [
            f'" Note ",{HEADER},,Class',
            *(f'"said ""ok"", then left",{line},,x' for line in valid_lines[130:140]),
        ],
        [HEADER.replace("V7,", ""), valid_lines[0]],
        [f"{HEADER},Amount", f"{valid_lines[0]},1"],
        [HEADER.lower(), valid_lines[0]],
        [HEADER.replace(",", ";"), valid_lines[0].replace(",", ";")],
        ["  ", valid_lines[0]],
        valid_lines[:3],
        [HEADER],
        [],
    ]
    lines = [
        (upload_id, *line)
        for upload_id, texts in enumerate(files, start=1)
        for line in enumerate(texts, start=1)
    ]
    lines += [(15, 2, valid_lines[0]), (99, 1, HEADER), (99, 2, csv_line(1, 5000))]
    names = [
        "a.csv",
        "A.csv",
        None,
        "b.csv",
        "b.csv",
        None,
        "c.csv",
        "c.csv",
        "a.csv ",
        *["d.csv"] * 4,
        "A.csv",
        "",
    ]
    return [
        (upload_id, name, START + timedelta(hours=upload_id // 2))
        for upload_id, name in enumerate(names, start=1)
    ], lines


def _edge_case_messages(features: np.ndarray, labels: np.ndarray) -> list[tuple]:
    large_payment = payload(9, 5000)
    payloads = [
        *labelled_payloads(features, labels),
        *[large_payment] * 40,
        *(
            payload(-0.0, 4000, Class=label)
            for label in (1, 0.0, "1", 2, None, True, math.nan)
        ),
        *(
            payload(0, 4000, V3=value)
            for value in (None, "1.5", math.nan, -math.inf, True, [1], {"V3": 1}, 7)
        ),
        payload(1, math.inf, V9=None),
        payload(
            2,
            3000,
            **{
                "fx.rate": 1.5,
                "Région": "é",
                "Terminal": {"Amount": 1},
                "Tags": ["a:", 1],
                "": None,
            },
        ),
        large_payment[:-1] + b', "Amount": 1}',
        large_payment[:-1] + b', "Amount": "9"}',
        b'{"Amount": "x", ' + large_payment[1:],
        large_payment.replace(b" ", b"\n  ") + b"\n",
        large_payment.lower(),
        large_payment[:-1],
        large_payment + large_payment,
        b"[" + large_payment + b"]",
        large_payment[:-1] + b', "Note": "\xff"}',
        *(None, b"", b"null", b"7", b"{}", b"\x80\xc1"),
    ]
    offsets = (
        np.random.default_rng(3)
        .choice([1, 1, 1, 1, 2, 63, 64, 10**9], len(payloads))
        .cumsum()
        .tolist()
    )
    return [
        (
            max(0, i - 150) % 4,
            offset - 5,
            START + timedelta(minutes=i * 97 % 4000),
            body,
        )
        for i, (offset, body) in enumerate(zip(offsets, payloads))
    ]


def _saved_models() -> list[tuple]:
    """Build five model versions, including tied save timestamps and two with identical weights."""
    rows = []
    for model_id, trainer, hours in (
        (1, "standard", 5),
        (2, "balanced", 5),
        (3, "standard", 30),
        (4, "standard", 30),
        (6, "balanced", 1),
    ):
        weights = np.random.default_rng(model_id % 4).normal(0.2, 0.5, 30).round(2)
        stds = np.r_[1e5, np.ones(28), 60.0]
        weights[[6, 8]], stds[8], weights[20] = 0.0, 0.0, -weights[10]
        means = np.full(30, 0.0 if trainer == "standard" else 0.1)
        saved_at = START + timedelta(hours=hours)
        rows.append(
            (
                model_id,
                trainer,
                saved_at,
                FEATURE_NAMES,
                means,
                stds,
                weights,
                -2.0,
                None,
            )
        )
    return rows


def _saved_trees() -> list[tuple]:
    def make_node(n_rows: int, *split) -> dict:
        return {
            "n_rows": n_rows,
            **dict(
                zip(("split_feature", "split_value", "left_node", "right_node"), split)
            ),
        }

    trees = [
        [
            make_node(256, 29, 0.0, 2, 1),
            make_node(255, tree_id, 0.4, 4, 3),
            make_node(1),
            make_node(tree_id),
            make_node(255 - tree_id),
        ]
        for tree_id in range(1, 20)
    ]
    return list(enumerate([*trees, [make_node(256)]]))


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows for every table, covering the edge cases that jobs must handle."""
    features, labels = random_payments(200, seed=2)
    uploads, lines = _edge_case_uploads(features)
    return {
        "card_txns": _edge_case_history(),
        "uploads": uploads,
        "upload_lines": lines,
        "txn_messages": _edge_case_messages(features[20:], labels[20:]),
        "prior_alerts": [(9.0, 5000.0, 1.0)] * 2
        + [(0.0, 4000.0, None), (None,) * 3, (math.nan, 1e22, math.inf)],
        "saved_models": _saved_models(),
        "saved_trees": _saved_trees(),
    }
