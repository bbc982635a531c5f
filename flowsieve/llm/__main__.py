"""Run one corpus operator on a Parquet table, and publish its result in a folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.minhash import SimilarityConfig
from flowsieve.llm.near_duplicates import drop_near_duplicates
from flowsieve.llm.neighbour_vote import fit_knn_classifier
from flowsieve.llm.packing import assemble_sequences, pack_documents
from flowsieve.llm.pii import redact_personal_data
from flowsieve.llm.prefix_trie import build_prefix_trie
from flowsieve.llm.quality import drop_low_quality
from flowsieve.llm.sharding import write_shards
from flowsieve.llm.substrings import remove_repeated_spans
from flowsieve.llm.tokens import count_tokens
from flowsieve.llm.url_filter import judge_captures
from flowsieve.llm.vector_codes import write_codes
from flowsieve.session import start_session
from flowsieve.sources.folders import VersionedFolder

# Omitted options fall back to the operator's defaults.
_OPTIONS = {
    "benchmark": {"required": True, "help": "table of item_id and text"},
    "changes": {"required": True, "help": "table of dated changes to the lists"},
    "labels": {"required": True, "help": "table of doc_id and a 0/1 label"},
    "tokenizer-path": {
        "required": True,
        "help": "a byte-level BPE file of the tokenizers library",
    },
    "sequence-length": {"required": True, "type": int},
    "end-id": {
        "required": True,
        "type": int,
        "help": "the token that ends documents, and pads",
    },
    "shards": {"required": True, "type": int},
    "seed": {"type": int},
    "window": {
        "type": int,
        "help": "the fewest consecutive words that count as shared",
    },
    "shingle-words": {"type": int},
    "threshold": {"type": float},
    "sample-rows": {
        "type": int,
        "help": "the most documents on which the rules are timed",
    },
    "label": {"help": "the column of the labels to learn"},
    "neighbours": {"type": int},
    "max-examples": {"type": int, "help": "the most labelled documents that may vote"},
    "parts": {"type": int, "help": "the bytes of a code"},
    "rounds": {"type": int},
}
_TABLES = ("benchmark", "changes", "labels")


def _deduplicate(docs: DataFrame, **similarity: float) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(**similarity))


def _pack(
    docs: DataFrame, sequence_length: int, end_id: int, **options: str | int
) -> DataFrame:
    """Pack the documents into padded sequences of token ids."""
    segments = pack_documents(
        docs, sequence_length=sequence_length, end_id=end_id, **options
    )
    return assemble_sequences(segments, sequence_length, pad_id=end_id)


def _classify(docs: DataFrame, labels: DataFrame, **options: str | int) -> DataFrame:
    """Score every document by the labels of its nearest neighbours."""
    return fit_knn_classifier(docs, labels, **options).score(docs)


_COMMANDS: dict[str, tuple[Callable, str]] = {
    "filter": (drop_low_quality, "sample-rows"),
    "urls": (judge_captures, "changes"),
    "licenses": (scan_licenses, ""),
    "deduplicate": (_deduplicate, "shingle-words threshold"),
    "cut-repeats": (remove_repeated_spans, "window"),
    "decontaminate": (drop_contaminated, "benchmark window"),
    "redact": (redact_personal_data, ""),
    "count": (count_tokens, "tokenizer-path"),
    "pack": (_pack, "tokenizer-path sequence-length end-id seed"),
    "shard": (write_shards, "shards seed"),
    "classify": (_classify, "labels label neighbours max-examples"),
    "compress": (write_codes, "parts rounds"),
    "trie": (build_prefix_trie, ""),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run the command and return the output table's path."""
    parser = argparse.ArgumentParser(
        prog="python -m flowsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (run, option_names) in _COMMANDS.items():
        summary = run.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "table", help="the documents, captures, vectors or turns"
        )
        subparser.add_argument("out", help="folder that the result is published into")
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = vars(parser.parse_args(argv))

    spark = spark or start_session()
    run = options.pop("run")
    output_dir = options.pop("out")
    df = spark.read.parquet(options.pop("table"))
    options |= {
        name: spark.read.parquet(options[name]) for name in _TABLES if name in options
    }
    if run in (write_shards, write_codes):
        return run(df, output_dir, **options)
    with VersionedFolder(spark, output_dir).publish() as path:
        run(df, **options).write.parquet(path)
    return path


if __name__ == "__main__":
    print(main())
