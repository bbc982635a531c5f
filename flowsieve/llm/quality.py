"""Rule-based quality filtering with a cascade that evaluates the most cost-effective rule first.

Each rule's runtime and rejections are measured on a sample. The rules are then ordered by
rejections per second and chained in one CASE expression that short-circuits on the first match.
The order affects cost and the reported rejection reason, but not which rows pass. No shuffle is
needed.

Each row is evaluated on its own text, so duplicate rows and null IDs need no special handling. Null
and empty texts have no words and are rejected as too short. There is no maximum length. Empty input
produces an empty result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.expressions import (
    WHITESPACE_CHARS,
    bind,
    count_characters,
    indices,
    record,
    split_words,
    text_or_empty,
)

SAMPLE_ROWS = 500

_PHRASE_WORDS = 3
_POSITION_MASK = (1 << 31) - 1
_MIN_SECONDS = 1e-9

# Common English insults that have no harmless everyday meaning.
_INSULTS = [
    "cretin",
    "cretins",
    "dumbass",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "imbeciles",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "scumbag",
    "stupid",
]


@dataclass(frozen=True)
class Text:
    """Input to the quality rules: a text, its words and its non-blank lines."""

    text: Column
    words: Column
    lines: Column

    @classmethod
    def read(cls, func: Callable[["Text"], Column]) -> Column:
        """Evaluate `func` on the row's text, splitting it only once."""
        lines = F.filter(
            F.split(text_or_empty(), "\n"),
            lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
        )
        parts = record(words=split_words(text_or_empty()), lines=lines)
        return bind(
            parts,
            lambda bound: func(cls(text_or_empty(), bound["words"], bound["lines"])),
        )

    @property
    def n_words(self) -> Column:
        """The number of words."""
        return F.size(self.words).cast("long")

    @property
    def word_chars(self) -> Column:
        """The total length of all words, in code points."""
        return F.length(F.concat_ws("", self.words)).cast("long")

    @property
    def n_symbols(self) -> Column:
        """The number of symbols typical of markup and spam."""
        return count_characters(self.text, "#*$%&|<>").cast("long")

    @property
    def n_insults(self) -> Column:
        """The number of insults, ignoring case and surrounding punctuation."""
        words = F.split(F.lower(self.text), r"\P{L}+")
        return F.size(F.filter(words, lambda word: word.isin(_INSULTS))).cast("long")

    @property
    def n_dup_lines(self) -> Column:
        """The number of lines that duplicate an earlier line."""
        return (F.size(self.lines) - F.size(F.array_distinct(self.lines))).cast("long")

    @property
    def n_repeat_words(self) -> Column:
        """The number of words covered by trigrams that occur more than once in the text.

        Each trigram's hash and position are packed into an integer key. Sorting the keys yields a
        small set of candidates, and only those are sorted and compared by their actual words.
        """

        def ngram_at(position: Column) -> list[Column]:
            return [self.words[position + i] for i in range(_PHRASE_WORDS)]

        def decode_key(key: Column) -> Column:
            position = key.bitwiseAND(_POSITION_MASK).cast("int")
            return record(phrase=F.concat_ws(" ", *ngram_at(position)), place=position)

        keys = F.transform(
            indices(0, F.size(self.words) - _PHRASE_WORDS + 1),
            lambda position: F.xxhash64(*ngram_at(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position),
        )
        candidates = _find_duplicates(
            keys, lambda a, b: a.bitwiseXOR(b).bitwiseAND(~_POSITION_MASK) == 0
        )
        duplicates = _find_duplicates(
            F.transform(candidates, decode_key), lambda a, b: a["phrase"] == b["phrase"]
        )
        covered_positions = F.transform(
            duplicates["place"], lambda start: indices(start, start + _PHRASE_WORDS)
        )
        return F.size(F.array_distinct(F.flatten(covered_positions))).cast("long")

    def share_of_lines(self, predicate: Callable[[Column], Column]) -> Column:
        """Return the fraction of lines matching `predicate`, or 0 if there are no lines."""
        return F.size(F.filter(self.lines, predicate)) / F.greatest(
            F.size(self.lines), F.lit(1)
        )


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[Text], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among texts that pass earlier rules."""

    rule: Rule
    seconds: float
    rejection: float


def _too_short(n_words: Column) -> Column:
    return n_words < 50


def _repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 2 * n_repeat_words > n_words


BASE_RULES = (
    Rule("too_short", lambda t: _too_short(t.n_words)),
    Rule("repeated_phrases", lambda t: _repetitive(t.n_repeat_words, t.n_words)),
)

RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule(
        "word_length", lambda t: ~F.try_divide(t.word_chars, t.n_words).between(2.5, 12)
    ),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > F.size(t.lines)),
    Rule("digits", lambda t: 2 * count_characters(t.text, "0-9") > F.length(t.text)),
    Rule("capitals", lambda t: 2 * count_characters(t.text, "A-Z") > F.length(t.text)),
    Rule(
        "bullets",
        lambda t: t.share_of_lines(lambda s: s.substr(1, 2).isin("- ", "• ")) > 0.9,
    ),
    Rule("teasers", lambda t: t.share_of_lines(lambda s: s.endswith("...")) > 0.5),
    Rule("undecodable", lambda t: 20 * (F.size(F.split(t.text, "�")) - 1) > t.n_words),
    Rule("filler", lambda t: t.text.contains("orem ipsum dolor")),
    # Allow occasional quoted insults: reject only at three or more, and at least one per 100 words.
    Rule("insults", lambda t: 100 * t.n_insults >= F.greatest(t.n_words, F.lit(300))),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile the rules on at most `sample_rows` documents and order them by cost-effectiveness."""
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0).limit(sample_rows)

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(rule: Rule, text: Text) -> Column:
        return record(
            began=nano_time(),
            fired=rule.rejects(text).eqNullSafe(True),
            ended=nano_time(),
        )

    trials = Text.read(lambda text: F.array(*(time_rule(rule, text) for rule in rules)))
    duration_exprs = [
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began) / 1e9")
        for i in range(len(rules))
    ]
    by_outcome = sample.select(trials.alias("trials")).groupBy("trials.fired")
    outcome_stats = by_outcome.agg(*duration_exprs, F.count("*")).collect()
    seconds = [
        _MIN_SECONDS + sum(row[1 + i] for row in outcome_stats)
        for i in range(len(rules))
    ]
    return order_rules(
        rules, seconds, {tuple(row[0]): row[-1] for row in outcome_stats}
    )


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order the rules by rejections per second on the texts not yet rejected.

    `outcomes` counts the sampled texts by which rules fired, so a rule made redundant by an
    earlier one ranks lower. Ties are broken by lower cost, then by original order.
    """
    remaining, ordered = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(count for fired, count in outcomes.items() if fired[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / seconds[i], -seconds[i]))
        rejection_rate = rejections[best] / max(sum(outcomes.values()), 1)
        ordered.append(RuleEstimate(rules[best], seconds[best], rejection_rate))
        remaining.remove(best)
        outcomes = {
            fired: count for fired, count in outcomes.items() if not fired[best]
        }
    return ordered


def first_rejection(cascade: Sequence[RuleEstimate], text: Text) -> Column:
    """Return the name of the first rule that fires, or null. Later rules are not evaluated."""
    reason = F.when(F.lit(False), "")
    for estimate in cascade:
        reason = reason.when(estimate.rule.rejects(text), estimate.rule.name)
    return reason


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Keep the rows that pass `BASE_RULES` and `rules` in one cascade, preserving all columns."""
    cascade = plan_cascade(docs, [*BASE_RULES, *rules], sample_rows)
    return docs.filter(Text.read(lambda text: first_rejection(cascade, text)).isNull())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return `doc_id`, the `Text` counts, `base_failed`, `kept` and `rejected_by` for each row.

    `kept` matches the result of `drop_low_quality`. `BASE_RULES` are evaluated from the counts, and
    only texts that pass them enter the cascade of `rules`. Other columns of `docs` are ignored.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    short_reason, repetitive_reason = (rule.name for rule in BASE_RULES)

    def apply_rules(text: Text, counts: Column) -> Column:
        reason = (
            F.when(_too_short(counts["n_words"]), short_reason)
            .when(
                _repetitive(counts["n_repeat_words"], counts["n_words"]),
                repetitive_reason,
            )
            .otherwise(first_rejection(cascade, text))
        )
        return F.array(record(counts=counts, rejected_by=reason))

    def build_report(text: Text) -> Column:
        counts = record(**{name: getattr(text, name) for name in metric_names})
        return bind(counts, lambda bound_counts: apply_rules(text, bound_counts))

    reason = F.col("rejected_by")
    return docs.select("doc_id", F.inline_outer(Text.read(build_report))).select(
        "doc_id",
        "counts.*",
        F.coalesce(reason.isin(short_reason, repetitive_reason), F.lit(False)).alias(
            "base_failed"
        ),
        reason.isNull().alias("kept"),
        reason,
    )


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort `values` and keep the elements that match an adjacent one according to `is_match`."""
    return bind(
        F.sort_array(values),
        lambda arr: F.filter(
            arr,
            lambda x, i: is_match(x, F.get(arr, i - 1))
            | is_match(x, F.get(arr, i + 1)),
        ),
    )
