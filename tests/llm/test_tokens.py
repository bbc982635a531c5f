import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flowsieve.llm import queries, tokens
from flowsieve.llm.tokens import Encoder, count_tokens, load_vocabulary, tokenizer_file
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, read_sample_rows

TEXT_FRAGMENTS = [
    *"aZ09.,=<|>' \n\r\t\x0b\x1c\x00\x85\xa0 \u3000\u0338\u0301éİΣ漢😀",
    *[
        "'s",
        "'ll",
        "the",
        " the",
        "  ",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "endoftext",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len((text or "").encode()), len(token_ids)


def saved(tmp_path, merges, use_regex=True):
    vocab_tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab_tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=use_regex
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path / "tokenizer.json")


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@settings(max_examples=200, deadline=None)
@given(texts=TEXTS)
def test_encoder_matches_tokenizer(name, texts):
    vocabulary = load_vocabulary(tokenizer_file(name))
    expected = [
        vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    encoder = Encoder(vocabulary)
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
    assert encoder.count(pa.array(texts))[0].tolist() == list(map(len, expected))


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_single_token(
    tmp_path,
):
    vocabulary = load_vocabulary(saved(tmp_path, [("b", "c"), ("a", "b"), ("ab", "c")]))
    single_token_texts = vocabulary.whole["text"].to_pylist()
    assert "ab" in single_token_texts and "abc" not in single_token_texts
    n_tokens, n_whole = Encoder(vocabulary).count(pa.array(["abc", "ab,bc"]))
    assert (n_tokens.tolist(), n_whole.tolist()) == ([2, 3], [0, 3])


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    with pytest.raises(ValueError, match="does not split"):
        load_vocabulary(saved(tmp_path, [("s", ".")], use_regex=False))


def test_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 0)
    encoder = Encoder(load_vocabulary(tokenizer_file(queries.COUNTING_TOKENIZER)))
    counts = [
        encoder.count(pa.array([text]))[0][0]
        for text in ("the qzxv", "vxzq", "the qzxv")
    ]
    assert counts[0] == counts[2] > 2


def test_handles_edge_case_rows_and_empty_table(spark):
    path = tokenizer_file(queries.COUNTING_TOKENIZER)
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), path).drop(
        "n_whole"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        reference_token_counts(make_edge_case_rows())
    )
    assert count_tokens(documents(spark, []), path).collect() == []
    assert sort_rows(count_tokens(documents(spark, [(1, None)]), path).collect()) == [
        (1, 0, 0, 0)
    ]


def test_sample_documents(spark, sample_dir):
    expected = [
        (*row, row[2] > 1024)
        for row in reference_token_counts(read_sample_rows(sample_dir))
    ]
    counts_df = queries.token_counts(spark, sample_dir).drop("n_whole")
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
