"""Lossless prefix filtering to prune text pairs that share only boilerplate (Xiao et al., 2008).

Each text's shingles are sorted in one global order, rarest first. The overlap of two texts is at
most the number of shingles either has remaining from their first shared shingle. A text therefore
only needs to be indexed by its first few shingles (its prefix), each of which bounds the size of a
possible match. Template shingles are frequent and sort last, so they generate no candidates.

They do not generate a row per text either. Each batch emits one posting list per shingle, is joined
with the corpus-wide document frequencies, and selects its prefixes from those lists.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.batches import Words, split_batches, run_starts
from flowsieve.llm.memory import lean_heap, lean_task, limit_arrow_batch_size
from flowsieve.llm.minhash import SimilarityConfig, shingle_hash_sets
from flowsieve.llm.steps import Steps
from flowsieve.operators.joins import salted_join
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

_POSTINGS_SCHEMA = (
    "batch long, bucket long, holders array<struct<node: long, size: long>>"
)
_PREFIXES_SCHEMA = "node long, bucket long, size long, reach long"


def rare_shingle_buckets(
    texts: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Return `node`, `bucket`, `size` and `reach` rows for `texts` with `node` and `text` columns.

    Any two similar texts share a bucket in which neither's size exceeds the other's `reach` (its
    maximum match size). At least one of them is therefore *early* in that bucket: `reach >= size`.
    """

    def select_prefixes(postings: pa.Table) -> pa.Table:
        with lean_heap():
            return _build_prefixes(postings, similarity)

    with Steps() as local_steps, limit_arrow_batch_size(texts.sparkSession):
        build_postings = partial(_build_postings, width=similarity.shingle_words)
        postings = local_steps.store(
            texts.select("node", "text").mapInArrow(build_postings, _POSTINGS_SCHEMA),
            "postings",
        )
        doc_freqs = postings.groupBy("bucket").agg(
            F.sum(F.size("holders")).alias("count")
        )
        shared_postings = salted_join(
            postings, doc_freqs.filter("count > 1"), "bucket", ["batch"]
        )
        return steps.store(
            shared_postings.groupBy("batch").applyInArrow(
                select_prefixes, _PREFIXES_SCHEMA
            ),
            "prefixes",
        )


@lean_task
def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one posting list per shingle and batch, using the batch's first node as its ID."""
    for batch in split_batches(batches):
        shingle_sets = list(
            shingle_hash_sets(Words.of(batch["text"], lower=True), width)
        )
        sizes = [len(hashes) for hashes in shingle_sets]
        shingles = np.concatenate(shingle_sets).view(np.int64)
        order = np.argsort(shingles)
        starts = run_starts(shingles[order])
        node_sizes = pa.StructArray.from_arrays(
            [batch["node"], sizes], ["node", "size"]
        )
        postings = node_sizes.take(
            np.repeat(np.arange(len(shingle_sets)), sizes)[order]
        )
        posting_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), postings
        )
        batch_ids = pa.repeat(batch["node"][0], len(starts))
        yield pa.record_batch(
            {
                "batch": batch_ids,
                "bucket": shingles[order[starts]],
                "holders": posting_lists,
            }
        )


def _build_prefixes(postings: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compute the prefixes of one batch's texts from its postings and each shingle's `count`."""
    numerator, denominator = similarity.fraction.as_integer_ratio()
    sorted_postings = postings.sort_by(
        [("count", "descending"), ("bucket", "ascending")]
    )
    posting_lists = sorted_postings["holders"].combine_chunks()
    buckets = np.repeat(
        sorted_postings["bucket"].to_numpy(), pc.list_value_length(posting_lists)
    )
    nodes, sizes = (field.to_numpy() for field in posting_lists.flatten().flatten())
    node_order = np.argsort(nodes, kind="stable")
    nodes = nodes[node_order]
    buckets = buckets[node_order]
    sizes = sizes[node_order]
    remaining = np.arange(1, len(nodes) + 1) - np.searchsorted(nodes, nodes)
    # At Jaccard threshold t, similar sets of sizes m and n overlap by at least (m + n) * t / (1 + t).
    max_match_sizes = remaining * (numerator + denominator) // numerator - sizes
    ranked = pa.table(
        {"node": nodes, "bucket": buckets, "size": sizes, "reach": max_match_sizes}
    )
    return ranked.filter(remaining * denominator >= sizes * numerator)
