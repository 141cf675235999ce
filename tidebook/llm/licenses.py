"""Licence detection using the Dice coefficient over word bigrams, as one SQL expression per row.

A licence may be a whole file, a header or a single sentence, so the candidate *passages* compared
with the templates are all spans of consecutive sentences. A line break also ends a sentence.
Two exact filters prune most comparisons. Size filter: sets whose sizes differ too much cannot reach
the threshold, so a span is extended only until it is too large for every template. Prefix filter:
a matching passage can miss only a limited number of a template's bigrams, so the passage, and hence
its document, must contain at least one of the template's longest bigrams.
"""

import json
from collections.abc import Iterable
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tidebook.llm.columns import bind, named, null_to_empty
from tidebook.llm.license_templates import Templates, common_templates
from tidebook.llm.rows import pack_rows, unpack_rows

# Equivalent spelling variants, mapped to their canonical form.
_SPELLING_REPLACEMENTS = {"licence": "license", "https:": "http:", " & ": " and "}

# Start of a copyright notice. The year and holder differ between copies of a licence.
_COPYRIGHT_PATTERN = r"(?m)^[^\w\n]{0,40}(?:copyright|©|\(c\))[ ©(c)]*+\d{4}"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_BLANK_LINES_PATTERN = r"\n[^\p{L}\p{N}]*\n"

# A sentence contains at least one word and includes its leading separators.
_SENTENCE_PATTERN = r"(?s)\G[^\p{L}\p{N}]*+.+?(?:[.!?](?=\s)|(?=\n)|\z)"
_LEADING_SEPARATOR_PATTERN = r"\A([^\p{L}\p{N}]*\n)?\s*"

_TEMPLATE_TYPE = "array<struct<license: string, bigrams: array<bigint>>>"

# Field order defines the sort order of matches. ``brevity`` is the negated sentence count.
_MATCHES_TYPE = (
    "array<struct<evidence: double, license: string, dice: double, brevity: int, first: int,"
    " last: int>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Templates | None = None,
    min_dice: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Add the top-ranked ``license``, its ``dice`` coefficient, and all ``matches``.

    Each passage is assigned to its most similar template if the score reaches ``min_dice``; ties
    go to the identifier that sorts last. ``matches`` lists each licence once, with its Dice
    coefficient and normalised passage, ranking longer and more similar matches first. Matches are
    selected greedily in that order, dropping any that overlap one already selected. Texts with no
    match, including null or empty ones, get a null licence and empty ``matches``. Rows are
    processed independently.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    resolved_templates = common_templates() if templates is None else templates
    matcher = _TemplateMatcher(documents.sparkSession, resolved_templates, min_dice)
    text = normalise(named(text_column), matcher.openings)
    scanned = pack_rows(documents, matches=bind(text, matcher.matches))
    best = get("matches", 0)
    labelled = scanned.withColumns({"license": best["license"], "dice": best["dice"]})
    return unpack_rows(labelled, "license", "dice", "matches")


def normalise(text: Column, openings: Iterable[tuple[str, str]] = ()) -> Column:
    """Lowercase text, standardise spelling, strip copyright notices and collapse blank lines.

    A notice ends with its sentence or line, or before any of the ``openings`` (the first two words
    of each licence). An "all rights" clause on the same line is moved to its own line.
    """
    text = lower(null_to_empty(text))
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    terminators = [
        "all rights",
        *(rf"\b{_WORD_SEPARATOR_PATTERN.join(pair)}" for pair in sorted(openings)),
    ]
    notice_pattern = (
        rf"{_COPYRIGHT_PATTERN}.*?(?:[.!?](?=\s)|$|(?={'|'.join(terminators)}))"
    )
    text = regexp_replace(text, f"{notice_pattern}(.*?(?=all rights))?", "$1\n")
    return regexp_replace(text, _BLANK_LINES_PATTERN, "\n\n")


class _TemplateMatcher:
    """Match text against template literals, preprocessed with the same expressions as documents."""

    def __init__(self, spark: SparkSession, templates: Templates, min_dice: float):
        self._min_dice = min_dice
        self._min_ratio = min_dice / (2 - min_dice) - 1e-9
        pairs = explode(from_json(lit(json.dumps(templates)), "array<array<string>>"))
        templates_df = (
            spark.range(1, numPartitions=1)
            .select(pairs.alias("pair"))
            .select(
                col("pair")[0], _extract_words(normalise(col("pair")[1])).alias("words")
            )
            .withColumn("bigrams", _hash_bigrams(col("words")))
        )
        bigram_sets = []
        self._telling = set()
        self.openings = set()
        for license_id, words, bigrams in templates_df.collect():
            lengths = {
                key: len(a) + len(b) for key, a, b in zip(bigrams, words, words[1:])
            }
            max_missing = len(lengths) - ceil(self._min_ratio * len(lengths))
            self._telling.update(
                sorted(lengths, key=lengths.get, reverse=True)[: max_missing + 1]
            )
            self.openings.update(pairwise(words[:2]))
            bigram_sets.append({"license": license_id, "bigrams": list(lengths)})
        self._templates = from_json(lit(json.dumps(bigram_sets)), _TEMPLATE_TYPE)

    def matches(self, text: Column) -> Column:
        """Return the licence matches in a normalised text."""

        def match_templates(templates: Column) -> Column:
            sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
            matches = bind(sentences, lambda x: self._matches_among(x, templates))
            return when(F.size(templates) > 0, matches)

        def prefilter_and_match(bigrams: Column) -> Column:
            shared_bigrams = array_intersect(
                bigrams, flatten(self._templates["bigrams"])
            )
            templates = bind(
                shared_bigrams, lambda x: self._possible(self._templates, x)
            )
            return when(
                self._has_telling_bigram(bigrams), bind(templates, match_templates)
            )

        return coalesce(
            bind(bind(_extract_words(text), _hash_bigrams), prefilter_and_match),
            array(),
        )

    def _has_telling_bigram(self, bigrams: Column) -> Column:
        in_list = ", ".join(f"{bigram}L" for bigram in sorted(self._telling)) or "NULL"
        return call_function(
            "exists", bigrams, expr(f"bigram -> bigram IN ({in_list})")
        )

    def _possible(self, templates: Column, bigrams: Column) -> Column:
        """Return the templates that overlap ``bigrams`` enough for a match to be possible."""

        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(array_intersect(bigrams, template["bigrams"]))
            return overlap >= greatest(
                F.size(template["bigrams"]) * self._min_ratio, lit(1)
            )

        return F.filter(templates, has_min_overlap)

    def _matches_among(self, sentences: Column, templates: Column) -> Column:
        def with_passage(match: Column) -> Column:
            passage = array_join(
                _slice_array(sentences, match["first"], -match["brevity"]), ""
            )
            fields = (match[name].alias(name) for name in ("license", "dice"))
            return struct(
                *fields,
                regexp_replace(passage, _LEADING_SEPARATOR_PATTERN, "").alias(
                    "passage"
                ),
            )

        sentence_bigrams = bind(transform(sentences, _extract_words), _sentence_bigrams)
        candidates = bind(sentence_bigrams, lambda x: self._matching_runs(x, templates))
        ranked = sort_array(bind(candidates, _remove_overlapping_matches), asc=False)
        return transform(bind(ranked, _best_match_per_license), with_passage)

    def _matching_runs(self, sentence_bigrams: Column, templates: Column) -> Column:
        """Return the matching spans per start sentence, keeping the shortest per bigram set."""
        no_matches = array().cast(_MATCHES_TYPE)
        sizes = transform(templates, lambda template: F.size(template["bigrams"]))
        max_size = array_max(sizes) / self._min_ratio

        def make_state(counts: Column, matches: Column) -> Column:
            return struct(counts.alias("counts"), matches.alias("found"))

        def find_matches_from(first: Column, increments: Column) -> Column:
            def add_new_bigrams(count: Column, ranges: Column) -> Column:
                new_bigrams = F.filter(
                    ranges, lambda x: first.between(x["since"], x["through"])
                )
                return count + F.size(new_bigrams)

            def extend_span(acc: Column, last: Column) -> Column:
                def update_state(counts: Column) -> Column:
                    def append_match(match: Column) -> Column:
                        appended = concat(acc["found"], array(match))
                        return when(match.isNull(), acc["found"]).otherwise(appended)

                    matches = bind(
                        self._best_match(counts, templates, first, last), append_match
                    )
                    return when(
                        counts[0] > acc["counts"][0], make_state(counts, matches)
                    ).otherwise(acc)

                return bind(
                    zip_with(acc["counts"], increments[last], add_new_bigrams),
                    update_state,
                )

            def scan_spans(max_length: Column) -> Column:
                candidates = bind(
                    _span_bigrams(sentence_bigrams, first, max_length),
                    lambda x: self._possible(templates, x),
                )
                initial = make_state(
                    array_repeat(lit(0), F.size(templates) + 1), no_matches
                )
                final = aggregate(
                    sequence(first, first + max_length - 1), initial, extend_span
                )
                return when(F.size(candidates) > 0, final["found"]).otherwise(
                    no_matches
                )

            return bind(_max_span_length(sentence_bigrams, first, max_size), scan_spans)

        return bind(
            _incremental_bigram_counts(sentence_bigrams, templates),
            lambda increments: transform(
                sentence_bigrams, lambda _, first: find_matches_from(first, increments)
            ),
        )

    def _best_match(
        self, counts: Column, templates: Column, first: Column, last: Column
    ) -> Column:
        """Return the span's best template match, or null if it scores below ``min_dice``.

        ``counts`` holds the span's distinct bigram count, then its overlap with each template.
        """

        def score_template(template: Column, i: Column) -> Column:
            total_size = counts[0] + F.size(template["bigrams"])
            dice = 2 * counts[i + 1] / total_size
            license_id = template["license"].alias("license")
            return struct(dice.alias("dice"), license_id, total_size.alias("both"))

        def to_match(best: Column) -> Column:
            match = struct(
                ((best["dice"] - self._min_dice) * best["both"]).alias("evidence"),
                *(best[name].alias(name) for name in ("license", "dice")),
                (first - last - 1).alias("brevity"),
                first.alias("first"),
                last.alias("last"),
            )
            return when(best["dice"] >= self._min_dice, match)

        return bind(array_max(transform(templates, score_template)), to_match)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words."""
    hashes = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
    return F.slice(hashes, 1, greatest(F.size(words) - 1, lit(0)))


def _tail(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def _slice_array(items: Column, first: Column, length: Column) -> Column:
    """Return a non-empty slice by index. Spark's ``slice`` would scan all preceding elements."""
    return transform(sequence(first, first + length - 1), lambda i: items[i])


def _sentence_bigrams(words_by_sentence: Column) -> Column:
    """Return each sentence's bigrams, starting with the one linking it to the previous sentence."""

    def hash_sentence(words: Column, i: Column) -> Column:
        previous_word = try_element_at(get(words_by_sentence, i - 1), lit(-1))
        return concat(array(xxhash64(previous_word, words[0])), _hash_bigrams(words))

    return transform(words_by_sentence, hash_sentence)


def _incremental_bigram_counts(sentence_bigrams: Column, templates: Column) -> Column:
    """Return the bigrams each sentence can add to a span: all of them, then those per template.

    A bigram is new to spans that start after its previous occurrence, i.e. at a sentence in the
    range ``since`` to ``through``. Extending a span therefore only updates counts, at a cost
    independent of the span's length.
    """

    def index_bigrams(bigrams: Column, sentence: Column) -> Column:
        def to_occurrence(bigram: Column, i: Column) -> Column:
            through = when(i > 0, sentence).otherwise(sentence - 1)
            fields = {
                "bigram": bigram,
                "sentence": sentence,
                "at": i,
                "through": through,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(bigrams, to_occurrence)

    def add_start_ranges(occurrences: Column) -> Column:
        def to_range(current: Column, i: Column) -> Column:
            prev = get(occurrences, i - 1)
            since = when(
                prev["bigram"] == current["bigram"], prev["through"] + 1
            ).otherwise(0)
            fields = (
                current[name].alias(name)
                for name in ("sentence", "at", "bigram", "through")
            )
            return struct(*fields, since.alias("since"))

        return sort_array(transform(occurrences, to_range))

    def group_by_template(ranges: Column) -> Column:
        def filter_to_template(template: Column) -> Column:
            return bind(
                array_intersect(template["bigrams"], ranges["bigram"]),
                lambda shared: F.filter(
                    ranges, lambda x: array_contains(shared, x["bigram"])
                ),
            )

        return concat(array(ranges), transform(templates, filter_to_template))

    def group_by_sentence(ranges: Column) -> Column:
        starts = F.filter(
            sequence(lit(0), F.size(ranges) - 1), lambda i: ranges[i]["at"] == 0
        )
        groups = zip_with(
            starts,
            sentence_bigrams,
            lambda start, bigrams: _slice_array(ranges, start, F.size(bigrams)),
        )
        return transform(groups, group_by_template)

    return bind(
        bind(
            sort_array(flatten(transform(sentence_bigrams, index_bigrams))),
            add_start_ranges,
        ),
        group_by_sentence,
    )


def _span_bigrams(sentence_bigrams: Column, first: Column, length: Column) -> Column:
    """Return the distinct bigrams in a span of consecutive sentences."""
    return array_distinct(
        bind(flatten(_slice_array(sentence_bigrams, first, length)), _tail)
    )


def _max_span_length(
    sentence_bigrams: Column, first: Column, max_size: Column
) -> Column:
    """Bound the sentence count of spans starting at ``first``, using exponential search.

    The search stops once the span is too large, or its first sentence adds no unique bigrams, in
    which case spans starting at the next sentence have the same sets. This keeps the cost linear
    on repeated lines.
    """
    remaining = F.size(sentence_bigrams) - first

    def update_bound(bound: Column, length: Column) -> Column:
        tail_size = F.size(_span_bigrams(sentence_bigrams, first + 1, length - 1))
        should_stop = bind(
            F.size(_span_bigrams(sentence_bigrams, first, length)),
            lambda size: (size > max_size) | (size == tail_size),
        )
        return coalesce(
            bound, when(length >= remaining, remaining).when(should_stop, length)
        )

    lengths = array(*(lit(2**power) for power in range(1, 31)))
    return coalesce(aggregate(lengths, lit(None).cast("int"), update_bound), remaining)


def _remove_overlapping_matches(by_first_sentence: Column) -> Column:
    """Greedily select non-overlapping matches, highest-ranked first.

    The text is split at boundaries that no match crosses, so matches are only compared within
    their segment.
    """

    def add_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= match["last"]) & (match["first"] <= other["last"])

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(match))
        )

    def select_matches(split_points: Column) -> Column:
        def select_in_segment(end: Column, i: Column) -> Column:
            candidates = flatten(
                _slice_array(by_first_sentence, split_points[i], end - split_points[i])
            )
            return aggregate(
                sort_array(candidates, asc=False),
                array().cast(_MATCHES_TYPE),
                add_if_disjoint,
            )

        return flatten(transform(_tail(split_points), select_in_segment))

    def get_crossed_boundaries(matches: Column, first: Column) -> Column:
        return bind(sequence(first, coalesce(array_max(matches["last"]), first)), _tail)

    boundaries = sequence(lit(0), F.size(by_first_sentence))
    return bind(
        array_except(
            boundaries, flatten(transform(by_first_sentence, get_crossed_boundaries))
        ),
        select_matches,
    )


def _best_match_per_license(ranked: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        return get(
            ranked, array_position(ranked["license"], license_id).cast("int") - 1
        )

    return transform(array_distinct(ranked["license"]), get_first_match)
