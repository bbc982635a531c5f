"""Weakly supervised PII detection and redaction using only Spark expressions.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are base
spans and are always accepted. For the other kinds, broad patterns generate candidates, and regex,
gazetteer and context labelers vote on each. The first pass counts candidates by kind, votes and
features. Expectation-maximisation turns those counts into labeler reliabilities and soft labels,
which are used to train the span classifier. A second pass applies it to each row without a shuffle.

Rows are processed independently, so duplicate rows and null ids need no special handling. Null and
empty texts have no spans, and a null text stays null. Texts are never truncated. Empty input
produces an empty result and a model based only on the prior accuracies.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.expressions import (
    bind,
    find_all,
    indices,
    record,
    sweep_spans,
    text_or_empty,
)
from flowsieve.llm.pii_kinds import (
    BASE_KINDS,
    NEGATIVE_CUES,
    KINDS,
    LEARNED_KINDS,
    PLACEHOLDER_PATTERN,
    PiiKind,
)
from flowsieve.llm.weak_supervision import estimate_reliabilities, train_classifier

CONTEXT_CHARACTERS = 200

# Prior accuracy of each labeler, before fitting on a corpus.
LABELERS = {"regex": 0.9, "placeholder_regex": 0.99, "gazetteer": 0.9, "context": 0.9}

# Classifier features used alongside the votes, as (candidate field, regex) pairs.
_FEATURE_PATTERNS = (
    ("value", "[0-9]"),
    ("value", r"\p{Lu}"),
    ("value", r"[^\p{L}0-9]"),
    ("value", r"\A.{16}"),
    ("before", r"""[=:] ?["']?\z"""),
    ("before", r"(?:\A|[.!?\n]) ?\z"),
    ("after", r"\A ?[0-9]"),
)


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the classifier's weights for each learned kind."""

    accuracies: dict[str, float]
    weights: list[list[float]]
    context_characters: int


def fit_span_model(
    docs: DataFrame, context_characters: int = CONTEXT_CHARACTERS
) -> SpanModel:
    """Fit the model on candidates from all documents, collecting only aggregate counts to the driver.

    A cue votes only if it occurs within `context_characters` before a candidate, in both training
    and inference. The full text is always searched for candidates and base spans.
    """
    candidates = docs.select(
        F.explode(_find_candidates(LEARNED_KINDS, context_characters)).alias("span")
    )
    span = F.col("span")
    evidence = F.concat(
        F.array(span["kind"] - len(BASE_KINDS)),
        _labeler_votes(span),
        _span_features(span),
    )
    evidence_counts = candidates.groupBy(evidence.alias("evidence")).count().collect()

    table = np.array(
        sorted([count, *values] for values, count in evidence_counts), dtype=np.int64
    )
    table = table.reshape(-1, 2 + len(LABELERS) + len(_FEATURE_PATTERNS))
    counts, kinds = table[:, 0], table[:, 1]
    votes, features = np.hsplit(table[:, 2:], [len(LABELERS)])
    prior_accuracies = np.array(list(LABELERS.values()))
    labels = estimate_reliabilities(
        kinds, votes, counts, len(LEARNED_KINDS), prior_accuracies
    )
    weights = train_classifier(labels, kinds, votes, features, counts)
    accuracies = dict(zip(LABELERS, labels.accuracies.tolist()))
    return SpanModel(accuracies, weights.tolist(), context_characters)


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row, ignoring other columns.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `base` flag.
    Spans are sorted by kind, in `KINDS` order, then by start. Base spans may overlap; other spans
    are dropped if contained in another span. If `model` is omitted, one is fitted on `docs`.
    """
    kind_names = F.lit([kind.name for kind in KINDS])
    spans = F.transform(
        F.sort_array(_accepted_spans(model or fit_span_model(docs))["span"]),
        lambda s: record(
            kind=kind_names[s["kind"]],
            start=s["start"],
            end=s["end"],
            base=s["kind"] < len(BASE_KINDS),
        ),
    )
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and tagged with the kind of the first.
    """
    tags = F.lit([f"[{kind.name.upper()}]" for kind in KINDS])

    def replace_spans(span_entries: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.transform(indices(start, end), lambda i: characters[i])
            )

        def redact_segment(entry: Column) -> Column:
            covered_end = entry["reached"]
            start = entry["span"]["start"]
            segment = F.concat(
                slice_text(covered_end, start), tags[entry["span"]["kind"]]
            )
            return F.when(covered_end <= start, segment)

        suffix = slice_text(
            F.array_max(span_entries["span"]["end"]), F.size(characters)
        )
        return F.concat_ws("", F.transform(span_entries, redact_segment), suffix)

    def redact_text(span_entries: Column) -> Column:
        redacted = bind(
            F.split("text", ""),
            lambda characters: replace_spans(span_entries, characters),
        )
        return F.when(F.size(span_entries) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn(
        "text", bind(_accepted_spans(model or fit_span_model(docs)), redact_text)
    )


def _accepted_spans(model: SpanModel) -> Column:
    """Return the row's accepted spans in the format produced by `sweep_spans`."""

    def is_base(span: Column) -> Column:
        return span["kind"] < len(BASE_KINDS)

    def classify_span(span: Column, votes: Column) -> Column:
        weights = F.lit(model.weights)[span["kind"] - len(BASE_KINDS)]
        terms = F.zip_with(
            F.concat(F.lit([1]), votes, _span_features(span)),
            weights,
            lambda x, w: x * w,
        )
        return F.array_contains(votes, 1) & (
            F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) > 0
        )

    def is_accepted(span: Column) -> Column:
        well_formed = _dispatch_by_kind(
            span, BASE_KINDS, lambda kind: kind.well_formed(span["value"])
        )
        prediction = bind(
            _labeler_votes(span), lambda votes: classify_span(span, votes)
        )
        return F.when(is_base(span), well_formed).otherwise(prediction)

    spans = F.transform(
        F.filter(_find_candidates(KINDS, model.context_characters), is_accepted),
        lambda s: record(kind=s["kind"], start=s["start"], end=s["end"]),
    )
    return F.filter(
        sweep_spans(spans, lambda span: span["kind"]),
        lambda entry: is_base(entry["span"])
        | (entry["span"]["end"] > entry["reached"]),
    )


def _find_candidates(kinds: Sequence[PiiKind], context_characters: int) -> Column:
    """Return the matches of each kind's `finder` regex, with context and the kind's index in `KINDS`."""
    text = text_or_empty()

    def select_finders(trigger_chars: Column) -> Column:
        def build_finder(kind: PiiKind) -> Column:
            may_match = (
                trigger_chars.rlike(f"[{kind.needs}]") if kind.needs else F.lit(True)
            )
            finder_struct = record(
                kind=F.lit(KINDS.index(kind)), pattern=F.lit(kind.finder)
            )
            return F.when(may_match & text.rlike(kind.finder), finder_struct)

        return F.array_compact(F.array(*map(build_finder, kinds)))

    def find_matches(finder: Column) -> Column:
        return F.transform(
            find_all(text, finder["pattern"]),
            lambda match: record(
                kind=finder["kind"],
                start=match["start"],
                end=match["end"],
                value=match["value"],
                before=F.right(match["before"], F.lit(context_characters)),
                after=F.left(match["after"], F.lit(context_characters)),
            ),
        )

    # Prefilter with a single scan for required characters, so plain prose skips most finder regexes.
    required_chars = "".join(sorted({kind.needs for kind in kinds}))
    finders = bind(F.regexp_replace(text, f"[^{required_chars}]+", ""), select_finders)
    return F.flatten(F.transform(finders, find_matches))


def _labeler_votes(span: Column) -> Column:
    """Return the votes of `LABELERS` on a candidate: 1 (positive), -1 (negative) or 0 (abstain)."""
    value = span["value"]

    def is_preceded_by(cues: str) -> Column | None:
        words = "|".join(cues.split())
        pattern = rf"(?iu)(?<!\p{{L}})(?:{words})(?:[^\p{{L}}]+\p{{L}}{{1,6}}){{0,2}}[^\p{{L}}]*\z"
        return span["before"].rlike(pattern) if cues else None

    def matches_gazetteer(kind: PiiKind) -> Column | None:
        return value.rlike(kind.gazetteer) if kind.gazetteer else None

    well_formed = _dispatch_by_kind(
        span, LEARNED_KINDS, lambda kind: kind.well_formed(value)
    )
    has_cue = _dispatch_by_kind(
        span, LEARNED_KINDS, lambda kind: is_preceded_by(kind.cues)
    )
    # Cues precede placeholders as well as real values, so ignore positive cues for placeholders.
    is_placeholder = value.rlike(PLACEHOLDER_PATTERN)
    return F.array(
        F.coalesce(2 * well_formed.cast("int") - 1, F.lit(0)),
        F.when(is_placeholder, -1).otherwise(0),
        F.when(_dispatch_by_kind(span, LEARNED_KINDS, matches_gazetteer), 1).otherwise(
            0
        ),
        F.when(has_cue & ~is_placeholder, 1)
        .when(is_preceded_by(NEGATIVE_CUES), -1)
        .otherwise(0),
    )


def _span_features(span: Column) -> Column:
    return F.array(
        *(
            span[field].rlike(pattern).cast("int")
            for field, pattern in _FEATURE_PATTERNS
        )
    )


def _dispatch_by_kind(
    span: Column,
    kinds: Sequence[PiiKind],
    predicate: Callable[[PiiKind], Column | None],
) -> Column:
    """Evaluate `predicate` for the span's kind, returning null if it does not apply to that kind."""
    result = F.when(F.lit(False), False)
    for kind in kinds:
        if (outcome := predicate(kind)) is not None:
            result = result.when(span["kind"] == KINDS.index(kind), outcome)
    return result
