"""Brute-force reference implementations of the modelling steps, sharing no code with the library."""

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow.parquet as pq

FIELDS = ["mark", "model", "fuel", "province", "age", "mileage", "vol_engine"]


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def clean(rows: list[dict]) -> list[dict]:
    bounds = {
        "price": (1e3, 1e6),
        "mileage": (0, 1e6),
        "vol_engine": (0, 8_000),
        "year": (1984, 2024),
    }
    return [
        row | {"age": 2024 - row["year"], "y": math.log1p(row["price"])}
        for row in rows
        if all(
            row[name] is not None and low <= row[name] <= high
            for name, (low, high) in bounds.items()
        )
    ]


def read_clean_adverts(folder: str) -> list[dict]:
    return clean(read_rows(folder, "adverts"))


def encoder(rows: list[dict]) -> Callable[[dict], list[float]]:
    """Fit a target encoder and return a function that encodes a car's make and model."""
    targets = np.array([row["y"] for row in rows])
    groups = defaultdict(list)
    for row in rows:
        groups["mark", row["mark"]].append(row["y"])
        groups["model", row["model"]].append(row["y"])
    encodings, global_mean = {}, targets.mean()
    for key, group in groups.items():
        weight = (
            len(group) * targets.var() / (len(group) * targets.var() + np.var(group))
        )
        encodings[key] = weight * np.mean(group) + (1 - weight) * global_mean
    return lambda car: [
        encodings.get((field, car[field]), global_mean) for field in ("mark", "model")
    ]


class RidgeProblem:
    """Ridge regression on a dense design matrix, with category vocabularies fitted on the given rows."""

    def __init__(
        self,
        rows: list[dict],
        inner_fold: Callable[[dict], int],
        one_hot=FIELDS[2:4],
        numeric=FIELDS[4:],
    ):
        self.numeric = numeric
        self.indicators = [
            (field, value)
            for field in one_hot
            for value in sorted(
                {row[field] for row in rows},
                key=lambda text: (text is None, text or ""),
            )
        ]
        self.fields = [
            "mark",
            "model",
            *(field for field, _ in self.indicators),
            *numeric,
        ]
        self.encode = encoder(rows)
        out_of_fold_encoders = [
            encoder([row for row in rows if inner_fold(row) != fold])
            for fold in range(5)
        ]
        self.matrix = np.array(
            [self._line(row, out_of_fold_encoders[inner_fold(row)]) for row in rows]
        )
        self.targets = np.array([row["y"] for row in rows])

    def _line(self, car: dict, encode: Callable) -> list[float]:
        return [
            *encode(car),
            *(car[field] == value for field, value in self.indicators),
            *map(car.get, self.numeric),
        ]

    def solve(self, penalty: float = 1.0, left_out: str | None = None) -> np.ndarray:
        """Solve for the intercept and coefficients by least squares on the matrix augmented with L2 penalty rows."""
        matrix = self.matrix * [field != left_out for field in self.fields]
        dim = matrix.shape[1]
        augmented = np.block(
            [
                [np.ones((len(matrix), 1)), matrix],
                [np.zeros((dim, 1)), penalty**0.5 * np.eye(dim)],
            ]
        )
        q, r = np.linalg.qr(augmented)
        return np.linalg.solve(r, q.T @ np.append(self.targets, np.zeros(dim)))

    def prices(
        self, cars: list[dict], solution: np.ndarray | None = None, **solve_kwargs
    ) -> np.ndarray:
        solution = self.solve(**solve_kwargs) if solution is None else solution
        return np.expm1(
            np.array([[1, *self._line(car, self.encode)] for car in cars]) @ solution
        )


class SavedModel:
    """A reference model loaded directly from a bundle's Parquet tables."""

    def __init__(self, folder: str, name: str):
        [self.header] = [
            row for row in read_rows(folder, "model_bundles") if row["bundle"] == name
        ]
        self.trees = [
            row for row in read_rows(folder, "bundle_trees") if row["bundle"] == name
        ]
        encoding_rows = [
            row
            for row in read_rows(folder, "bundle_encodings")
            if row["bundle"] == name
        ]
        self.encodings = {
            (row["feature"], row["category"]): row["encoding"] for row in encoding_rows
        }

    def features(self, car: dict) -> dict[str, float]:
        values = {name: car[name] for name in FIELDS[4:]}
        unseen_encoding = self.header["unseen_encoding"]
        values |= {
            field: self.encodings.get((field, car[field]), unseen_encoding)
            for field in FIELDS[:2]
        }
        values |= {
            f"{field} is null" if car[field] is None else f"{field}_{car[field]}": 1
            for field in FIELDS[2:4]
        }
        return {name: values.get(name, 0) for name in self.header["feature_names"]}

    def shapley(self, car: dict) -> tuple[float, dict[str, float]]:
        """Return the base value and per-feature Shapley values by enumerating all subsets of each tree's features."""
        features = self.features(car)
        base_value = self.header["base_score"]
        shap_values = dict.fromkeys(features, 0.0)
        for tree in self.trees:
            players = sorted(
                {node["feature"] for node in tree["nodes"] if node["left_child"] >= 0}
            )
            subsets = np.arange(2 ** len(players))
            masks = {name: subsets >> bit & 1 == 1 for bit, name in enumerate(players)}
            payoffs = (
                tree["weight"]
                * _coalition_value(tree["nodes"], 0, features, masks)
                * np.ones(len(subsets))
            )
            base_value += payoffs[0]
            weights = np.array(
                [
                    1 / (len(players) * math.comb(len(players) - 1, size))
                    for size in range(len(players))
                ]
            )
            for name, mask in masks.items():
                shap_values[name] += weights[np.bitwise_count(subsets[~mask])] @ (
                    payoffs[mask] - payoffs[~mask]
                )
        return base_value, shap_values

    def by_field(self, car: dict) -> tuple[float, dict[str, float]]:
        base, values = self.shapley(car)
        return base, {
            field: sum(
                value for name, value in values.items() if name.startswith(field)
            )
            for field in FIELDS
        }


def _coalition_value(
    nodes: list[dict], node_index: int, features: dict, masks: dict[str, np.ndarray]
):
    node = nodes[node_index]
    if node["left_child"] < 0:
        return node["leaf_value"]
    left, right = (
        _coalition_value(nodes, node[side], features, masks)
        for side in ("left_child", "right_child")
    )
    left_fraction = nodes[node["left_child"]]["row_count"] / node["row_count"]
    branch_value = left if features[node["feature"]] <= node["threshold"] else right
    return np.where(
        masks[node["feature"]],
        branch_value,
        left_fraction * left + (1 - left_fraction) * right,
    )
