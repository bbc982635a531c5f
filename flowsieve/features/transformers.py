"""`pyspark.ml` feature transformers for linear and tree models, on batch or streaming data."""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.features.numeric import imputed_sql, scaled_sql
from flowsieve.features.one_hot import InfrequentLevelPolicy, Vocabulary
from flowsieve.features.state import FittedState
from flowsieve.features.store import load_state, read_state, write_state
from flowsieve.functions.columns import quoted
from flowsieve.roles import ColumnRoles


class Feature(NamedTuple):
    """A transformer's output feature and its source column."""

    name: str
    column_name: str


class FeatureTransformer(Model, MLWritable, MLReadable):
    """Encodes cleaned predictors as non-missing numeric features; other columns pass through.

    A numeric predictor with no training values is excluded from `features`, and `transform`
    returns it as null.

    Attributes:
        features: The model's inputs in order: numeric features first, then categorical.
    """

    def __init__(self, state: FittedState, include_leaks: bool = False):
        super().__init__()
        excluded = () if include_leaks else state.leaks
        self.state = state
        self.include_leaks = include_leaks
        self._numbers = [name for name in state.numbers if name not in excluded]
        self._vocabularies = [
            v for v in state.vocabularies if v.column_name not in excluded
        ]
        self.features = [
            Feature(name, name) for name in self._numbers if name in state.stats
        ]
        for vocabulary in self._vocabularies:
            self.features += [
                Feature(n, vocabulary.column_name) for n in self._names(vocabulary)
            ]

    @abstractmethod
    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the helper columns used to compute categorical features."""

    def array(self) -> Column:
        """Return all `features` as one array of doubles. Requires the `look_up` helper columns."""
        numeric_exprs = [
            self._number_sql(name) for name in self._numbers if name in self.state.stats
        ]
        return F.expr(self._array_sql(numeric_exprs))

    def with_array(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add all `features` as one array of doubles, keeping the columns of `df`."""
        encoded = self.look_up(df).withColumn(name, self.array())
        return encoded.selectExpr(*map(quoted, [*df.columns, name]))

    def to_columns(self, df: DataFrame) -> DataFrame:
        """Replace the predictors with one double column per feature, named after the feature."""
        if len({feature.name.lower() for feature in self.features}) < len(
            self.features
        ):
            raise ValueError("two features have the same name; use with_array instead")
        outputs = {
            feature.name: f"get(_features, {i})"
            for i, feature in enumerate(self.features)
        }
        return self.with_array(df, "_features").selectExpr(
            *self._replacing_predictors(df, outputs)
        )

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = {name: self._number_sql(name) for name in self._numbers}
        outputs |= self._category_outputs()
        return self.look_up(dataset).selectExpr(
            *self._replacing_predictors(dataset, outputs)
        )

    def _replacing_predictors(
        self, df: DataFrame, outputs: dict[str, str]
    ) -> list[str]:
        """Build a select list that replaces the predictors with `outputs`, at the first's index."""
        predictors = {
            *self.state.numbers,
            *(v.column_name for v in self.state.vocabularies),
        }
        insert_at = min(i for i, name in enumerate(df.columns) if name in predictors)
        passthrough = [quoted(name) for name in df.columns if name not in predictors]
        encoded = [f"{sql} AS {quoted(name)}" for name, sql in outputs.items()]
        return [*passthrough[:insert_at], *encoded, *passthrough[insert_at:]]

    def _array_sql(self, numeric_exprs: list[str]) -> str:
        """Return SQL for an array of `numeric_exprs` followed by all categorical features."""
        numeric_array = f"CAST(array({', '.join(numeric_exprs)}) AS array<double>)"
        return f"concat({', '.join([numeric_array, *map(self._block_sql, self._vocabularies)])})"

    @abstractmethod
    def _number_sql(self, name: str) -> str:
        """Return SQL for a numeric predictor's feature."""

    @abstractmethod
    def _names(self, vocabulary: Vocabulary) -> list[str]:
        """Return the feature names for a categorical column."""

    @abstractmethod
    def _block_sql(self, vocabulary: Vocabulary) -> str:
        """Return SQL for a categorical column's feature array."""

    @abstractmethod
    def _category_outputs(self) -> dict[str, str]:
        """Map each categorical output column of `transform` to its SQL expression."""


class LinearTransformer(FeatureTransformer):
    """Scaled numeric features and an `indicators` array for linear and neural models.

    The transform is a pure projection.
    """

    def look_up(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"_slot_{v.column_name}": v.slot() for v in self._vocabularies}
        )

    def _number_sql(self, name: str) -> str:
        return scaled_sql(name, self.state.stats)

    def _names(self, vocabulary: Vocabulary) -> list[str]:
        return vocabulary.features

    def _block_sql(self, vocabulary: Vocabulary) -> str:
        # One comparison per indicator would generate a method too large for the JVM to compile.
        slot = quoted(f"_slot_{vocabulary.column_name}")
        width = len(vocabulary.features)
        return f"transform(array_repeat({slot}, {width}), (_set, _place) -> double(_place = _set))"

    def _category_outputs(self) -> dict[str, str]:
        return {"indicators": self._array_sql([])}


class TreeTransformer(FeatureTransformer):
    """Imputation and ordinal encoding for tree models, which need no scaling or indicators."""

    def look_up(self, df: DataFrame) -> DataFrame:
        code_columns = {
            v.column_name: f"_code_{v.column_name}" for v in self._vocabularies
        }
        missing_columns = {
            name: output
            for name, output in code_columns.items()
            if output not in df.columns
        }
        return self.state.codes.encode(df, missing_columns)

    def _number_sql(self, name: str) -> str:
        return imputed_sql(name, self.state.stats)

    def _names(self, vocabulary: Vocabulary) -> list[str]:
        return [vocabulary.column_name]

    def _block_sql(self, vocabulary: Vocabulary) -> str:
        return f"array({self._category_outputs()[vocabulary.column_name]})"

    def _category_outputs(self) -> dict[str, str]:
        return {
            v.column_name: quoted(f"_code_{v.column_name}") for v in self._vocabularies
        }


class _Writer(MLWriter):
    def __init__(self, transformer: FeatureTransformer):
        super().__init__()
        self._transformer = transformer

    def saveImpl(self, path: str) -> None:
        extra_metadata = {"include_leaks": self._transformer.include_leaks}
        DefaultParamsWriter.saveMetadata(
            self._transformer, path, self.sparkSession, extra_metadata
        )
        write_state(self._transformer.state, path)


class _Reader(MLReader):
    def __init__(self, kind: type[FeatureTransformer]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> FeatureTransformer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self._kind(
            read_state(self.sparkSession, path), metadata["include_leaks"]
        )


class Artifact(NamedTuple):
    """A named transformer. Variants with leakage columns exist only to show metric inflation."""

    kind: type[FeatureTransformer]
    ttl_included: bool
    serves: tuple[str, ...]

    def build(self, state: FittedState) -> FeatureTransformer:
        return self.kind(state, self.ttl_included)


ARTIFACTS = {
    "preprocess_linear": Artifact(LinearTransformer, False, ("logistic", "neural")),
    "preprocess_linear_with_ttl": Artifact(
        LinearTransformer, True, ("logistic", "neural")
    ),
    "preprocess_tree": Artifact(TreeTransformer, False, ("forest", "boosted")),
    "preprocess_tree_with_ttl": Artifact(TreeTransformer, True, ("forest", "boosted")),
}


def load_transformer(
    spark: SparkSession, artifacts_dir: str, name: str
) -> FeatureTransformer:
    """Load a fitted transformer by its name in `ARTIFACTS`."""
    return ARTIFACTS[name].build(load_state(spark, artifacts_dir))


class FeatureEncoder(Estimator):
    """Fits one of the `ARTIFACTS` as a stage of a `pyspark.ml.Pipeline`."""

    def __init__(
        self,
        artifact: str,
        roles: ColumnRoles,
        level_policy: InfrequentLevelPolicy = InfrequentLevelPolicy(),
    ):
        super().__init__()
        self.artifact = ARTIFACTS[artifact]
        self.roles = roles
        self.folding = level_policy

    def _fit(self, dataset: DataFrame) -> FeatureTransformer:
        return self.artifact.build(FittedState.fit(dataset, self.roles, self.folding))
