import pytest

from flowsieve.llm import queries, queries_sql
from flowsieve.llm.__main__ import main
from flowsieve.llm.tokens import tokenizer_file
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import make_text
from tests.support import assert_tables_equal, run_sql


def test_commands_chain_from_documents_to_sequences(spark, tmp_path):
    rows = [(1, make_text(1)), (2, "too short"), (3, make_text(3)), (4, make_text(4))]
    create_small_df(spark, rows, "doc_id int, text string").write.parquet(
        f"{tmp_path}/docs"
    )
    items_df = create_small_df(
        spark, [("q1", make_text(3, 5))], "item_id string, text string"
    )
    items_df.write.parquet(f"{tmp_path}/items")
    tokenizer = tokenizer_file(queries.COUNTING_TOKENIZER)

    path = f"{tmp_path}/docs"
    for command, *options in [
        ["filter", "--sample-rows", "2"],
        ["decontaminate", "--benchmark", f"{tmp_path}/items", "--window", "4"],
        ["shard", "--shards", "2"],
        [
            "pack",
            "--tokenizer-path",
            tokenizer,
            "--sequence-length",
            "64",
            "--end-id",
            "50256",
        ],
    ]:
        path = main([command, path, f"{tmp_path}/{command}", *options], spark)
    sequences = spark.read.parquet(path).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 4}
    assert {len(row.ids) for row in sequences} == {4 * 64}


def test_commands_score_documents_and_build_trie(spark, sample_dir, tmp_path):
    def run_command(command, table, *options):
        input_path = f"{sample_dir}/{table}.parquet"
        output_path = main(
            [command, input_path, f"{tmp_path}/{command}", *options], spark
        )
        return spark.read.parquet(input_path), spark.read.parquet(output_path)

    docs_df, scores_df = run_command(
        "classify", "documents", "--labels", f"{sample_dir}/labels.parquet"
    )
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    turns_df, trie_df = run_command("trie", "conversations")
    assert (
        trie_df.filter("depth > 0").groupBy().sum("n_convs").first()[0]
        == turns_df.count()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_span_removal, queries_sql.REPEATED_SPAN_REMOVAL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.vector_codes, queries_sql.VECTOR_CODES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_reference(spark, sample_dir, query, statement):
    assert_tables_equal(query(spark, sample_dir), run_sql(sample_dir, statement))
