"""Feature transformers, fitted on the train split only and applied unchanged to any data."""

from flowsieve.features.store import VersionMismatchError
from flowsieve.features.transformers import ARTIFACTS, FeatureEncoder, load_transformer

__all__ = ["ARTIFACTS", "FeatureEncoder", "VersionMismatchError", "load_transformer"]
