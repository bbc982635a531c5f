import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowsieve.llm.queries import PACKING_TOKENIZER
from flowsieve.llm.tokens import tokenizer_file
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, make_text

# Synthetic documents: two clean ones, plus a test case for each stage.
ROWS = [
    (1, make_text("clean", 200)),
    (2, make_text("junk").replace(" ", "### ")),
    (3, make_text("clean", 200)),
    (4, make_text("clean", 195)),
    (5, f"{make_text('leak')} {make_text('item', 12)}"),
    (6, f"{make_text('letter')} someone@mail.test"),
    (7, make_text("long", 3000)),
    (8, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, ROWS).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, make_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected_texts = {
        1: make_text("clean", 200),
        6: f"{make_text('letter')} [EMAIL]",
        7: make_text("long", 3000),
    }
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in expected_texts.items()
    }


def test_redaction_updates_n_chars(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    redacted_df = corpus_pipeline.redact(spark, docs, data_dir)
    assert redacted_df.dtypes == docs.dtypes
    assert redacted_df.filter("doc_id = 6").first().n_chars == len(
        f"{make_text('letter')} [EMAIL]"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, data_dir, name, stage):
    docs = documents(spark, make_edge_case_rows())
    result_df = stage(spark, docs, data_dir)
    expected_count = {"quality_rules": 7, "near_duplicates": 13}.get(
        name, len(make_edge_case_rows())
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == expected_count
    else:
        assert (result_df.columns, len(result_df.collect())) == (
            docs.columns,
            expected_count,
        )
    assert stage(spark, documents(spark, []), data_dir).collect() == []
