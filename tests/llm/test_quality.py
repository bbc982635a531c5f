import random
import re
from collections import Counter

from pyspark.sql import functions as F

from flowsieve.llm import quality, queries
from flowsieve.llm.quality import (
    RuleEstimate,
    Rule,
    Text,
    drop_low_quality,
    first_rejection,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    spaced_words,
    read_sample_rows,
    windows,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic texts, each deliberately corrupted to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": " ".join(make_text(2, 30).split() * 2),
    "symbols": make_text(3).replace(" ", "# "),
    "word_length": make_text(4).replace(" ", "mmmmmmmmmm "),
    "repeated_lines": make_text(5, 240) + "\nmenu" * 30,
    "digits": make_text(6)
    .replace("a", "11")
    .translate(str.maketrans("eiourn", "234567")),
    "capitals": make_text(7).upper(),
    "bullets": "- " + make_text(8).replace("\n", "\n- "),
    "teasers": make_text(9).replace("\n", "...\n"),
    "undecodable": make_text(10).replace("é", "�"),
    "filler": "Lorem ipsum dolor sit amet " + make_text(11),
    "insults": make_text(12) + " Stupid, pathetic loser!",
}


def reference_quality_stats(doc_id, text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        n + k
        for n, gram in enumerate(windows(words, 3))
        if trigram_counts[gram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        doc_id,
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def kept_by_hand(text):
    _, n_words, word_chars, n_symbols, n_dup_lines, _, base_failed = (
        reference_quality_stats(None, text)
    )
    if base_failed:
        return False
    lines = [line for line in text.split("\n") if spaced_words(line)]
    n_insults = sum(
        word in quality._INSULTS for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    violations = [
        n_symbols > n_words / 10,
        not 2.5 <= word_chars / n_words <= 12,
        n_dup_lines > len(lines) / 2,
        *(
            len(re.findall(pattern, text)) > len(text) / 2
            for pattern in ("[0-9]", "[A-Z]")
        ),
        sum(line.startswith(("- ", "• ")) for line in lines) > 0.9 * len(lines),
        sum(line.endswith("...") for line in lines) > len(lines) / 2,
        text.count("\N{REPLACEMENT CHARACTER}") > n_words / 20,
        "orem ipsum dolor" in text,
        n_insults >= max(3, n_words / 100),
    ]
    return not any(violations)


def test_counts_match_brute_force_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#", " ", " ", "\n", "\r\n", "\t", "é"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(150)
    ]
    rows += [
        (200, "a b " * 40_000),
        (201, " ".join(make_text(0, 75).split() + make_text(0, 25).split())),
    ]
    stats_df = evaluate_quality(documents(spark, rows), rules=()).select(
        *COUNT_COLUMNS, "base_failed"
    )
    assert sort_rows(stats_df.collect()) == sort_rows(
        reference_quality_stats(*row) for row in rows
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    docs = documents(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            (99, make_text(0, 50)),
            *make_edge_case_rows(),
        ],
    )
    verdicts = evaluate_quality(docs).collect()
    reasons = {row.doc_id: row.rejected_by for row in verdicts}
    assert [reasons[n] for n in range(len(LOW_QUALITY_TEXTS))] == list(
        LOW_QUALITY_TEXTS
    )
    assert (reasons[99], reasons[905], reasons[900]) == (None, None, "too_short")

    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in verdicts if row.kept
    )


def test_keeps_benign_text_and_long_text_with_few_insults(spark):
    texts = [
        make_text(1) + " the clown put pond scum in the trash",
        LOW_QUALITY_TEXTS["insults"] + make_text(2, 900),
    ]
    assert drop_low_quality(documents(spark, enumerate(texts))).count() == 2


def test_verdicts_match_reference_on_partially_corrupted_texts(spark):
    texts = [
        f"{bad_text}\n{make_text(-n, n)}"
        for bad_text in LOW_QUALITY_TEXTS.values()
        for n in range(0, 400, 9)
    ]
    verdicts_df = evaluate_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "kept"
    )
    expected = dict(enumerate(map(kept_by_hand, texts)))
    assert (
        dict(verdicts_df.collect()) == expected
        and 100 < sum(expected.values()) < len(texts) - 100
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, None) for name in ("slow", "cheap", "redundant", "idle")]
    outcome_counts = {
        (True, True, True, False): 30,
        (True, False, False, False): 20,
        (False,) * 4: 50,
    }
    cascade = order_rules(rules, [10.0, 1.0, 2.0, 0.5], outcome_counts)
    assert [step.rule.name for step in cascade] == [
        "cheap",
        "slow",
        "idle",
        "redundant",
    ]
    assert [step.rejection for step in cascade] == [0.3, 20 / 70, 0, 0]


def test_plan_cascade_estimates_rejection_rates_from_sample(spark):
    docs = documents(spark, [(n, make_text(n, 10 + n % 4)) for n in range(40)])
    rules = [
        Rule("never", lambda t: t.n_words > 99),
        Rule("often", lambda t: t.n_words > 10),
    ]
    cascade = plan_cascade(docs, rules)
    assert [(step.rule.name, step.rejection) for step in cascade] == [
        ("often", 0.75),
        ("never", 0),
    ]


def test_plan_cascade_estimates_rule_cost_from_sample(spark):
    docs = documents(spark, [(n, make_text(n, 2000)) for n in range(40)])
    rules = [
        Rule("slow", lambda t: t.n_repeat_words >= 0),
        Rule("fast", lambda t: t.n_words > 0),
    ]
    fast, slow = plan_cascade(docs, rules)
    assert fast.rule.name == "fast" and slow.seconds > 2 * fast.seconds


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("all", lambda t: t.n_words > 0),
        Rule("bomb", lambda t: 1 / (t.n_words - 1) > 0),
    ]
    cascade = [RuleEstimate(rule, 1.0, 0.0) for rule in rules]
    rejected_by = Text.read(lambda text: first_rejection(cascade, text))
    assert documents(spark, [(1, "word")]).select(rejected_by).first()[0] == "all"


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_document_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(verdicts_df))
    expected = [
        (*reference_quality_stats(*row), kept_by_hand(row[1]))
        for row in read_sample_rows(sample_dir)
    ]
    assert sort_rows(verdicts_df.collect()) == sort_rows(expected)

    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    accuracy = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
    assert (
        labelled_df.filter("NOT base_failed AND toxic = 0").agg(accuracy).first()[0]
        > 0.99
    )
