"""Row-level license detection using prioritized signature rules.

Each text is tokenized into words: runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. Every occurrence of the three base phrases is reported. For signature matching, Unicode
spaces, quotes and dashes also act as separators, and the copyright sign is a separate word.

A single set intersection finds the keywords in a text, and a signature's regex runs only if all of
its keywords are present. Overlaps are then resolved: a detection contained in another is dropped,
and identical or partially overlapping spans are resolved by priority, then by signature order.

Rows are scanned independently, so duplicate rows and null ids need no special handling. Null and
empty texts have no words and no detections. Texts are not truncated. An empty table gives an empty
result, and columns other than `doc_id` and `text` are ignored.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.expressions import (
    ASCII_SEPARATORS,
    bind,
    find_all,
    indices,
    lower_ascii,
    record,
    split_words,
    sweep_spans,
    text_or_empty,
)
from flowsieve.llm.license_signatures import BASE_PHRASES, SIGNATURES, Signature

# Unicode spaces, punctuation and invisible format characters, for use in a regex character class.
_SEPARATOR_CHARS = r"\p{Z}\p{P}\p{Cf}®™"
_RULES_SCHEMA = "array<struct<rank:int,label:string,priority:int,keywords:array<string>,pattern:string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each row and return `doc_id`, `n_words`, `base`, `detections`, `labels` and `score`.

    `base` holds every base phrase match, and `detections` the signature matches left after overlap
    resolution. Each match has zero-based word offsets `start` and `end` (exclusive), a `label` and
    a `priority`. Offsets refer to each column's own tokenization. `labels` holds the distinct
    labels from both columns, and `score` is the highest priority divided by 100.
    """
    ranked_signatures = sorted(signatures, key=lambda signature: -signature.priority)

    def scan_text(text: Column, words: Column) -> Column:
        normalized = F.replace(
            F.replace(text, F.lit("\N{SOFT HYPHEN}")), F.lit("©"), F.lit(" © ")
        )
        has_unicode_separators = text.rlike(rf"[[^\x00-\x7F]&&[{_SEPARATOR_CHARS}©]]")
        normalized_words = F.when(
            has_unicode_separators,
            split_words(normalized, ASCII_SEPARATORS + _SEPARATOR_CHARS),
        ).otherwise(words)
        return record(
            n_words=F.size(words).cast("long"),
            base=F.sort_array(_match_signatures(words, BASE_PHRASES)),
            detections=bind(
                normalized_words,
                lambda tokens: _resolve_overlaps(
                    _match_signatures(tokens, ranked_signatures)
                ),
            ),
        )

    scan_result = bind(
        lower_ascii(text_or_empty()),
        lambda text: bind(
            split_words(text, ASCII_SEPARATORS), lambda words: scan_text(text, words)
        ),
    )
    all_matches = F.concat("base", "detections")
    return (
        docs.select("doc_id", F.inline(F.array(scan_result)))
        .withColumns(
            {
                c: F.transform(c, lambda d: d.dropFields("rank"))
                for c in ("base", "detections")
            }
        )
        .withColumn("labels", F.sort_array(F.array_distinct(all_matches["label"])))
        .withColumn("score", F.zeroifnull(F.array_max(all_matches["priority"])) / 100)
    )


def _match_signatures(words: Column, ranked_signatures: Sequence[Signature]) -> Column:
    """Return the matches of every signature whose keywords are all present in `words`."""
    rule_records = [
        vars(signature) | {"rank": rank, "pattern": f" (?:{signature.pattern})(?= )"}
        for rank, signature in enumerate(ranked_signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_records)), _RULES_SCHEMA)
    keywords = F.array_distinct(F.flatten(rules["keywords"]))

    def prefilter_rules(found_keywords: Column) -> Column:
        return F.filter(
            F.when(F.size(found_keywords) > 0, rules).otherwise(F.array()),
            lambda rule: F.forall(
                rule["keywords"], lambda word: F.array_contains(found_keywords, word)
            ),
        )

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def match_rule(text: Column, rule: Column) -> Column:
        rule_fields = {name: rule[name] for name in ("label", "priority", "rank")}
        return F.transform(
            find_all(text, rule["pattern"], count_words),
            lambda match: record(start=match["start"], end=match["end"], **rule_fields),
        )

    def apply_rules(candidate_rules: Column) -> Column:
        # Each word is preceded by exactly one space, so the space count equals the word count.
        text = F.when(
            F.size(candidate_rules) > 0, F.concat_ws(" ", F.lit(""), words, F.lit(""))
        )
        return bind(
            text,
            lambda s: F.flatten(
                F.transform(candidate_rules, lambda rule: match_rule(s, rule))
            ),
        )

    return bind(bind(F.array_intersect(words, keywords), prefilter_rules), apply_rules)


def _resolve_overlaps(detections: Column) -> Column:
    """Drop detections contained in another, then those that overlap a better-ranked detection."""

    def drop_outranked(spans: Column) -> Column:
        def is_outranked(span: Column, index: Column) -> Column:
            # Starts and ends are now both strictly increasing, so any overlapping span is fewer
            # than `span_length` array positions away.
            span_length = span["end"] - span["start"]

            def outranks_span(other_index: Column) -> Column:
                other = F.get(spans, other_index)
                overlaps = (other["start"] < span["end"]) & (
                    span["start"] < other["end"]
                )
                return other.isNotNull() & overlaps & (other["rank"] < span["rank"])

            return F.exists(
                indices(index - span_length + 1, index + span_length), outranks_span
            )

        return F.filter(spans, lambda span, index: ~is_outranked(span, index))

    sorted_spans = sweep_spans(detections, lambda detection: detection["rank"])
    return bind(
        F.filter(sorted_spans, lambda s: s["span"]["end"] > s["reached"])["span"],
        drop_outranked,
    )
