"""The model config: which column plays which role, and how the boosted trees are grown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import BooleanType, NumericType, StructType

from cardsift.errors import ConfigError
from cardsift.schema import AMOUNT, DEFAULT_SEED, FEATURES, FOLD, KEY, LABEL, MERCHANT

# The keys of a config's ``tuned_params`` section, with their SQL types.
TUNED_PARAMS = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "subsample": "double",
    "colsample_bytree": "double",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Target and feature columns. In the feature vector, passthrough columns precede scaled columns."""

    target: str = LABEL
    scaled: tuple[str, ...] = (AMOUNT,)
    passthrough: tuple[str, ...] = tuple(name for name in FEATURES if name != AMOUNT)

    def __post_init__(self) -> None:
        names = [self.target, *self.features]
        if not all(isinstance(name, str) for name in names):
            raise ConfigError(
                f"the target and the features must be column names, got {names}"
            )
        if not self.features:
            raise ConfigError("the config names no features")
        duplicates = sorted({name for name in names if names.count(name) > 1})
        if duplicates:
            raise ConfigError(f"columns with more than one role: {duplicates}")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.passthrough, *self.scaled)

    @classmethod
    def infer(
        cls, schema: StructType, target: str = LABEL, scaled: Sequence[str] = (AMOUNT,)
    ) -> FeatureSpec:
        """Infer features from the numeric columns, excluding the ID, fold and target columns."""
        excluded = {name.lower() for name in (KEY, MERCHANT, FOLD, target, *scaled)}
        passthrough = tuple(
            name for name in _numeric_columns(schema) if name.lower() not in excluded
        )
        spec = cls(target, tuple(scaled), passthrough)
        spec.check_against(schema)
        return spec

    def config_sections(self) -> dict[str, Any]:
        return {
            "target_column": self.target,
            "feature_columns": list(self.features),
            "preprocessing": {
                "scaler_name": "robust",
                "scaled_columns": list(self.scaled),
                "passthrough_columns": list(self.passthrough),
            },
        }

    def check_against(self, schema: StructType) -> None:
        require_numeric(schema, [self.target, *self.features])


def require_numeric(schema: StructType, names: Sequence[str]) -> None:
    numeric_columns = {name.lower() for name in _numeric_columns(schema)}
    invalid_columns = [name for name in names if name.lower() not in numeric_columns]
    if invalid_columns:
        raise ConfigError(f"columns that are missing or not numeric: {invalid_columns}")


def _numeric_columns(schema: StructType) -> list[str]:
    return [
        column.name
        for column in schema
        if isinstance(column.dataType, (NumericType, BooleanType))
    ]


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters for the boosted-tree learner. The defaults are the untuned baseline.

    ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled for each tree.
    ``l2_penalty`` regularizes leaf values. A leaf needs at least ``min_leaf_rows`` rows and a Hessian sum
    of ``min_leaf_weight``. Each feature has at most ``bins`` bins, whose edges are the candidate splits.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED
    bins: int = 64

    def __post_init__(self) -> None:
        constraints = {
            "n_estimators must be at least 1": self.n_estimators >= 1,
            "max_depth must be at least 1": self.max_depth >= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            "subsample must lie in (0, 1]": 0 < self.subsample <= 1,
            "colsample_bytree must lie in (0, 1]": 0 < self.colsample_bytree <= 1,
            "l2_penalty must be positive": self.l2_penalty > 0,
            "seed must not be negative": self.seed >= 0,
            "bins must lie between 4 and 256": 4 <= self.bins <= 256,
        }
        violations = [
            message for message, is_valid in constraints.items() if not is_valid
        ]
        if violations:
            raise ConfigError("; ".join(violations))

    @classmethod
    def from_tuned(
        cls, tuned_params: Mapping[str, Any], seed: int = DEFAULT_SEED
    ) -> BoostParams:
        missing = [
            name
            for name in TUNED_PARAMS
            if type(tuned_params.get(name)) not in (int, float)
        ]
        if missing:
            raise ConfigError(f"tuned_params lacks a number for {missing}")
        values = {
            name: (int if dtype == "int" else float)(tuned_params[name])
            for name, dtype in TUNED_PARAMS.items()
        }
        return cls(**values, seed=seed)

    def tuned(self) -> dict[str, float]:
        return {name: getattr(self, name) for name in TUNED_PARAMS}


PRODUCTION_PARAMS = BoostParams(
    n_estimators=100,
    max_depth=3,
    learning_rate=0.1,
    subsample=0.8,
    colsample_bytree=0.8,
)


@dataclass(frozen=True)
class ModelConfig:
    """Training settings parsed from a JSON config, plus the full document for the run record.

    A stored ``scale_pos_weight`` is informational only: it is recomputed from the training data.
    """

    spec: FeatureSpec
    params: BoostParams
    document: Mapping[str, Any] = field(compare=False)

    @classmethod
    def from_document(cls, document: Any) -> ModelConfig:
        if not isinstance(document, dict):
            raise ConfigError("a config must be a JSON object")
        preprocessing = _get_optional(document, "preprocessing", {})
        spec = FeatureSpec(
            target=document.get("target_column"),
            scaled=tuple(_get_optional(preprocessing, "scaled_columns", [])),
            passthrough=tuple(_get_optional(preprocessing, "passthrough_columns", [])),
        )
        seed = _get_optional(
            _get_optional(document, "fixed_params", {}), "random_state", DEFAULT_SEED
        )
        return cls(
            spec,
            BoostParams.from_tuned(_get_optional(document, "tuned_params", {}), seed),
            document,
        )


def _get_optional(section: Mapping[str, Any], name: str, default: Any) -> Any:
    """Return a config value, or ``default`` if it is missing or null. Its type must match the default's."""
    value = section.get(name)
    if value is None:
        return default
    if type(value) is not type(default):
        raise ConfigError(
            f"{name} must be of type {type(default).__name__}, got {value!r}"
        )
    return value


def build_config_document(
    spec: FeatureSpec,
    params: BoostParams,
    scale_pos_weight: float | None = None,
    **sections: Any,
) -> dict[str, Any]:
    """Build the JSON config document. Extra ``sections``, such as study scores, are included unchanged."""
    return {
        "model": "Boosted Trees",
        **spec.config_sections(),
        "tuned_params": params.tuned(),
        "fixed_params": {
            "scale_pos_weight": scale_pos_weight,
            "random_state": params.seed,
        },
        **sections,
    }
