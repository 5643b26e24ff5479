"""Domain definitions for car data: feature roles and valid values for each field."""

from dataclasses import dataclass

# Age is relative to a fixed year, so a saved model's predictions don't depend on when it is run.
BASE_YEAR = 2024

TARGET_ENCODED = ("mark", "model")
ONE_HOT = ("fuel", "province")
NUMERIC = ("age", "mileage", "vol_engine")
CATEGORICAL = TARGET_ENCODED + ONE_HOT
FEATURES = CATEGORICAL + NUMERIC

# Raw inputs contain the year of manufacture; models use the derived age.
RAW_NUMERIC_FIELDS = ("year", "mileage", "vol_engine")
CAR_FIELDS = CATEGORICAL + RAW_NUMERIC_FIELDS

# Inclusive plausibility bounds, in PLN, km, cc and years. Electric cars have zero engine displacement.
MAX_AGE = 40
BOUNDS = {
    "price": (1_000, 1_000_000),
    "mileage": (0, 1_000_000),
    "vol_engine": (0, 8_000),
    "age": (0, MAX_AGE),
    "year": (BASE_YEAR - MAX_AGE, BASE_YEAR),
}

# Fuel types and maximum string lengths accepted by the valuation service. Not enforced on adverts.
FUELS = ("CNG", "Diesel", "Electric", "Gasoline", "Hybrid", "LPG")
MAX_LENGTH = {"mark": 40, "model": 60, "province": 60}

# Bucket widths for grouping continuous fields in reports.
BAND_WIDTH = {"mileage": 25_000, "vol_engine": 250}

# Bundle names of the production model and its candidate replacement.
SERVED = "served"
CANDIDATE = "candidate"

FOLDS = 5
SEED = 42


@dataclass(frozen=True)
class FeatureRoles:
    """A model's input fields, grouped by encoding method."""

    target_encoded: tuple[str, ...] = TARGET_ENCODED
    one_hot: tuple[str, ...] = ONE_HOT
    numeric: tuple[str, ...] = NUMERIC

    def __post_init__(self):
        if not self.target_encoded or len(set(self.fields)) < len(self.fields):
            raise ValueError(
                f"one field at least must be target-encoded, and none may have two roles: {self}"
            )

    @property
    def fields(self) -> tuple[str, ...]:
        return self.target_encoded + self.one_hot + self.numeric

    @property
    def dense(self) -> tuple[str, ...]:
        """The fields that map to a single column of the design matrix."""
        return self.target_encoded + self.numeric

    def encoded(self, field: str) -> str:
        """Return the name of a field's encoded column. Numeric fields keep their name."""
        return field if field in self.numeric else f"{field}_enc"
