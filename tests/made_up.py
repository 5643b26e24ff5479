"""Small test tables. All adverts, requests and models are synthetic, and malformed ones are intentional."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.domain import CAR_FIELDS
from forecourt.sources.tables import ADVERT_COLUMNS

CAR = {
    "mark": "arvo",
    "model": "one",
    "fuel": "Diesel",
    "province": "North",
    "year": 2015,
    "mileage": 120_000,
    "vol_engine": 1_400,
}
START = datetime(2024, 1, 31, 22, 30)

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
_ADVERT = {
    name: {"string": _TEXT, "bigint": _WHOLE, "double": _REAL}[dtype]
    for name, dtype in ADVERT_COLUMNS.items()
}
_CHILDREN = {"left_child": pa.int32(), "right_child": pa.int32()}
_NODE = pa.struct(
    {
        "feature": _TEXT,
        "threshold": _REAL,
        **_CHILDREN,
        "leaf_value": _REAL,
        "row_count": _WHOLE,
    }
)
_SCHEMAS = {
    "adverts": {"advert_id": _WHOLE, **_ADVERT},
    "advert_lines": {"line_id": _WHOLE, "file_name": _TEXT, "line": _TEXT},
    "advert_updates": {
        "update_id": _WHOLE,
        "advert_id": _WHOLE,
        "updated_at": _TIME,
        **_ADVERT,
    },
    "valuation_requests": {"request_id": _WHOLE, "received_at": _TIME, "body": _TEXT},
    "form_submissions": {
        "submission_id": _WHOLE,
        "submitted_at": _TIME,
        **dict.fromkeys(CAR_FIELDS, _TEXT),
        "service_up": pa.bool_(),
    },
    "model_bundles": {
        "bundle": _TEXT,
        "kind": _TEXT,
        "base_score": _REAL,
        "unseen_encoding": _REAL,
        "feature_names": pa.list_(_TEXT),
        "metadata": _TEXT,
    },
    "bundle_encodings": {
        "bundle": _TEXT,
        "feature": _TEXT,
        "category": _TEXT,
        "encoding": _REAL,
    },
    "bundle_trees": {
        "bundle": _TEXT,
        "tree_no": _WHOLE,
        "weight": _REAL,
        "nodes": pa.list_(_NODE),
    },
}

# The last two provinces sort differently by code point than by UTF-16 code unit.
_MARKS = [
    "arvo",
    "Arvo",
    "arvo ",
    "b.r.x",
    "",
    None,
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
_FUELS = ["Diesel", "Diesel", "Gasoline", "Electric", "LPG", "diesel", None]
_PROVINCES = [
    "North",
    "North",
    "north",
    "St. South",
    "",
    "nan",
    None,
    "\N{FULLWIDTH TILDE}",
    "\N{AUTOMOBILE}",
]


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table])), path)
    return str(path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_exports(folder: Path, lines: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for file_name in {line["file_name"] for line in lines}:
        file_lines = [line["line"] for line in lines if line["file_name"] == file_name]
        (folder / file_name).write_text("\r\n".join(file_lines), encoding="utf-8-sig")
    return str(folder)


def make_advert(advert_id: int, **overrides) -> dict:
    return {
        "advert_id": advert_id,
        **CAR,
        "generation_name": None,
        "city": "Town",
        "price": 30_000.0,
    } | overrides


def update(update_id: int, advert_id: int, hours: float, **overrides) -> dict:
    return {
        "update_id": update_id,
        "updated_at": START + timedelta(hours=hours),
        **make_advert(advert_id, **overrides),
    }


def make_request(request_id: int, hours: float = 0, **overrides) -> dict:
    return {
        "request_id": request_id,
        "received_at": START + timedelta(hours=hours),
        "body": json.dumps(CAR | overrides),
    }


def make_submission(submission_id: int, hours: float = 0, **overrides) -> dict:
    form_fields = (
        {name: str(value) for name, value in CAR.items()}
        | {"service_up": True}
        | overrides
    )
    return {
        "submission_id": submission_id,
        "submitted_at": START + timedelta(hours=hours),
        **form_fields,
    }


def csv_line(index: int, row: dict) -> str:
    return ",".join(
        [
            str(index),
            *("" if row[name] is None else f'"{row[name]}"' for name in ADVERT_COLUMNS),
        ]
    )


def random_car(rng: random.Random) -> dict:
    """Generate a realistic car. The data is skewed: a third share one make and model, and many models occur once."""
    is_popular = rng.random() < 1 / 3
    mark = "arvo" if is_popular else rng.choice(_MARKS)
    age = rng.randrange(25)
    engine_volume = rng.choice([0, 999, 1_600, 2_000, 3_500])
    mileage = 1_000 * rng.randrange(5 + 20 * age)
    log_price = (
        11.6
        - 0.6 * math.sqrt(age)
        + 0.1 * _MARKS.index(mark)
        + engine_volume / 6_000
        - mileage / 2e6
    )
    return {
        "mark": mark,
        "model": (
            "one"
            if is_popular
            else rng.choice(["one", "two", "7", "", None, f"rare {rng.randrange(999)}"])
        ),
        "fuel": rng.choice(_FUELS),
        "province": rng.choice(_PROVINCES),
        "year": 2024 - age,
        "mileage": mileage,
        "vol_engine": engine_volume,
        "price": round(math.exp(log_price + rng.gauss(0, 0.1)), -2),
    }


def make_bundle_tables() -> dict[str, list[dict]]:
    """Build tables for two small models. Nodes are stored in random order, and each model has one single-leaf tree."""
    rng = random.Random(11)
    feature_ranges = {
        "mark": (9.5, 11.5),
        "model": (9.5, 11.5),
        **dict.fromkeys(
            ["fuel_Diesel", "fuel_LPG", "province_", "province_North", "province_nan"],
            (0.2, 0.8),
        ),
        "age": (0, 25),
        "mileage": (0, 300_000),
        "vol_engine": (0, 3_500),
    }
    scores = {"b": {"mae": 5.5, "r2": 0.5}, "a": {"mae": 5.5, "mape": 2}, "c": {}}
    headers = [
        {
            "bundle": "served",
            "kind": "random_forest",
            "base_score": 10.0,
            "metadata": json.dumps({"cv_all": scores}),
        },
        {
            "bundle": "candidate",
            "kind": "boosted_trees",
            "base_score": 10.4,
            "metadata": "{}",
        },
    ]
    known_categories = {
        "mark": ["arvo", "b.r.x", "", "caf\xe9"],
        "model": ["one", "two", "7"],
    }
    return {
        "model_bundles": [
            header | {"unseen_encoding": 10.3, "feature_names": list(feature_ranges)}
            for header in headers
        ],
        "bundle_encodings": [
            {"bundle": header["bundle"], "feature": feature, "category": category}
            | {"encoding": rng.uniform(9.5, 11.5)}
            for header in headers
            for feature, categories in known_categories.items()
            for category in categories
        ],
        "bundle_trees": [
            {
                "bundle": header["bundle"],
                "tree_no": tree_no,
                "weight": rng.uniform(0.1, 0.4),
            }
            | {"nodes": _random_tree(rng, feature_ranges, n_splits)}
            for header in headers
            for tree_no, n_splits in [(2, 0), (0, 25), (3, 1), (1, 140)]
        ],
    }


def _random_tree(
    rng: random.Random, feature_ranges: dict[str, tuple], n_splits: int
) -> list[dict]:
    leaf = {"feature": "unused", "threshold": 0.0, "left_child": -1, "right_child": -1}
    nodes = [
        leaf | {"leaf_value": rng.uniform(-1, 1), "row_count": 10**15}
        for _ in range(2 * n_splits + 1)
    ]
    unused_ids = rng.sample(range(1, len(nodes)), len(nodes) - 1)
    leaf_ids = [0]
    while unused_ids:
        node = nodes[leaf_ids.pop(rng.randrange(len(leaf_ids)))]
        left = unused_ids.pop()
        right = unused_ids.pop()
        feature = rng.choice([name for name in feature_ranges if name != "fuel_LPG"])
        threshold = rng.uniform(*feature_ranges[feature])
        # Integer age thresholds exercise the boundary case where a value equals the threshold.
        node.update(
            feature=feature, threshold=round(threshold, 0 if feature == "age" else 3)
        )
        node.update(left_child=left, right_child=right)
        nodes[left]["row_count"] = int(node["row_count"] * rng.uniform(0.2, 0.8))
        nodes[right]["row_count"] = node["row_count"] - nodes[left]["row_count"]
        leaf_ids += [left, right]
    return nodes
