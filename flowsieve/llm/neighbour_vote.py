"""Document scoring with a k-nearest-neighbour classifier in a latent semantic space.

The space is fitted on all documents, and the vectors of at most `max_examples` labelled examples
are broadcast. Documents are compared with every example in batches, and the nearest `neighbours`
vote, weighted by cosine similarity. A document's score depends only on its text.

- Examples tied with the k-th neighbour also vote, so results do not depend on order. Examples with
  identical vectors, such as duplicates, count as one neighbour with their mean label.
- Null or empty texts, and texts similar to no example, get the mean label of the examples, or 0.5
  if there are no examples. Long texts are not truncated.
- Null labels and labels with no matching document are ignored. Multiple labels per id are averaged.
- Duplicate rows are each scored. Other columns are ignored. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.columns import column
from flowsieve.llm.batches import split_batches
from flowsieve.llm.latent import QUANTIZATION_SCALE, LatentSpace, fit_latent_space
from flowsieve.llm.matrices import serialize_rows, deserialize_rows
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

DIMENSIONS = 48
NEIGHBOURS = 15
MAX_EXAMPLES = 20_000

_DOT_PRODUCT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier over example `vectors` in a latent `space`, with `labels` in [0, 1]."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` and `similarity` to its nearest example, without a shuffle."""
        broadcast_examples = docs.sparkSession.sparkContext.broadcast(
            (self.vectors, self.labels)
        )
        space, neighbours = self.space, self.neighbours

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = KnnClassifier(space, *broadcast_examples.value, neighbours)
            for batch in split_batches(batches):
                scores, similarities = model.vote(space.embed(batch["text"]))
                yield pa.record_batch(
                    [batch["doc_id"], scores, similarities], schema.names
                )

        score_fields = StructType.fromDDL("score double, similarity double")
        schema = StructType([docs.schema["doc_id"], *score_fields])
        return docs.select("doc_id", "text").mapInArrow(score_batches, schema)

    def vote(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's score and its highest cosine similarity to an example, clipped to [0, 1]."""
        max_dot_products = np.zeros(len(vectors))
        if not len(self.labels):
            return max_dot_products + 0.5, max_dot_products
        scores = max_dot_products + self.labels.mean()
        examples = self.vectors.T.astype(np.float32)
        kth_index = max(len(self.labels) - self.neighbours, 0)
        batch_size = max(_DOT_PRODUCT_BATCH_SIZE // len(self.labels), 1)
        for start in range(0, len(vectors), batch_size):
            batch_slice = slice(start, start + batch_size)
            dot_products = vectors[batch_slice].astype(np.float32) @ examples
            top_k = np.partition(dot_products, kth_index, axis=1)[:, kth_index:]
            flat_indices = np.flatnonzero(dot_products >= np.maximum(top_k[:, :1], 1))
            rows, neighbour_indices = np.divmod(flat_indices, len(self.labels))
            weights = dot_products[rows, neighbour_indices].astype(np.float64)
            total_weight = np.bincount(rows, weights, len(dot_products))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(dot_products)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[batch_slice],
                where=total_weight > 0,
            )
            max_dot_products[batch_slice] = top_k.max(axis=1)
        return scores, np.clip(max_dot_products / QUANTIZATION_SCALE**2, 0, 1)


def fit_knn_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
) -> KnnClassifier:
    """Fit the latent space on all `docs` and use the labelled documents as examples.

    `labels` has `doc_id` and the 0/1 column named by `label`. If more than `max_examples` documents
    are labelled, that many are sampled by a hash of their ids. This bounds both the model size (two
    bytes per dimension per example) and the cost of scoring a document.
    """
    if min(neighbours, max_examples) < 1:
        raise ValueError("a vote needs at least one neighbour and one example")
    space = fit_latent_space(docs, dimensions)
    label_value = column(label).cast("double")
    sampled_labels = (
        labels.filter(label_value.between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = serialize_rows(space.embed(batch["text"]))
            yield pa.record_batch({"vector": vectors, "label": batch["label"]})

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(embed_batches, "vector binary, label double")
        .groupBy("vector")
        .agg(F.avg("label").alias("label"))
        # Many texts may share an id, so apply the limit to the vectors as well.
        .orderBy(F.xxhash64("vector"), "vector")
        .limit(max_examples)
        .toArrow()
    )
    vectors = deserialize_rows(examples["vector"], np.int16, dimensions)
    return KnnClassifier(space, vectors, examples["label"].to_numpy(), neighbours)
