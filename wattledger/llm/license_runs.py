"""Match every run of consecutive sentences against licence templates without materialising per-run bigram sets.

A bigram is new to a run if its previous occurrence precedes the run. With those positions precomputed, a run
is extended one sentence at a time, keeping running counts of its distinct bigrams and those shared with a template.
Extension stops once the run is too large for the template, or all template bigrams in its first sentence have recurred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.llm.expressions import let

_RUNS_SCHEMA = """array<struct<minus_dice: double, minus_shared: int, license: string, family: string, sentences: int,
    first: int, last: int>>"""
_ACCUMULATOR_SCHEMA = (
    f"struct<distinct: int, shared: int, best: double, found: {_RUNS_SCHEMA}>"
)


def find_improving_runs(
    words: Column, templates: Column, min_overlap: float, threshold: float
) -> Column:
    """Return the runs that match a template better than any shorter run with the same ``first`` sentence.

    ``words`` holds the words of each sentence. A template is only tried if the full text contains at least
    the fraction ``min_overlap`` of its bigrams. Runs are returned as structs that sort best first.
    """

    def find_runs(bigrams: Column) -> Column:
        def filter_templates(shared_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                template_bigrams = template["bigrams"]
                return (
                    size(array_intersect(template_bigrams, shared_bigrams))
                    >= size(template_bigrams) * min_overlap
                )

            return F.filter(templates, has_min_overlap)

        def match_candidates(candidates: Column) -> Column:
            def match_text(text: Column) -> Column:
                return flatten(
                    transform(
                        candidates,
                        lambda template: _match_template_runs(
                            template, text, min_overlap, threshold
                        ),
                    )
                )

            indexed_text = struct(
                bigrams.alias("bigrams"),
                _previous_occurrences(bigrams),
                _sentence_starts(words),
            )
            return when(size(candidates) > 0, let(indexed_text, match_text)).otherwise(
                array().cast(_RUNS_SCHEMA)
            )

        return let(
            let(
                array_intersect(flatten(templates["bigrams"]), bigrams),
                filter_templates,
            ),
            match_candidates,
        )

    return let(let(flatten(words), _bigram_per_word), find_runs)


def _bigram_per_word(words: Column) -> Column:
    """Return the bigram ending at each word. The first word yields a unigram, which matches no template."""
    return transform(words, lambda word, pos: concat_ws(" ", get(words, pos - 1), word))


def _previous_occurrences(bigrams: Column) -> Column:
    """Return the position of each bigram's previous occurrence, or -1 if there is none."""

    def previous_positions(sorted_bigrams: Column) -> Column:
        def link_to_previous(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_bigrams, index - 1)
            prev_pos = when(
                prev_entry["bigram"] == entry["bigram"], prev_entry["place"]
            ).otherwise(-1)
            return struct(entry["place"].alias("place"), prev_pos.alias("previous"))

        return sort_array(transform(sorted_bigrams, link_to_previous))["previous"]

    indexed_bigrams = transform(
        bigrams, lambda bigram, pos: struct(bigram.alias("bigram"), pos.alias("place"))
    )
    return let(sort_array(indexed_bigrams), previous_positions).alias("previous")


def _sentence_starts(words: Column) -> Column:
    """Return the position of each sentence's first word, followed by the total word count."""
    word_offsets = flatten(
        transform(words, lambda sentence: sequence(lit(0), size(sentence) - 1))
    )
    starts = transform(
        array_append(word_offsets, 0), lambda offset, pos: when(offset == 0, pos)
    )
    return array_compact(starts).alias("starts")


def _match_template_runs(
    template: Column, text: Column, min_overlap: float, threshold: float
) -> Column:
    template_bigrams = template["bigrams"]
    starts = text["starts"]

    def index_sentence(sentence: Column) -> Column:
        """Return the previous positions of all bigrams ending in a sentence, and of those shared with the template."""
        positions = sequence(starts[sentence], starts[sentence + 1] - 1)
        shared_positions = F.filter(
            positions,
            lambda pos: array_contains(template_bigrams, text["bigrams"][pos]),
        )
        fields = {"distinct": positions, "shared": shared_positions}
        return struct(
            *[
                transform(values, lambda pos: text["previous"][pos]).alias(name)
                for name, values in fields.items()
            ]
        )

    def scan_runs(sentences: Column, first: Column, end_bound: Column) -> Column:
        def extend_run(acc: Column, last: Column) -> Column:
            def update_count(name: str) -> Column:
                unseen = F.filter(
                    sentences[last][name], lambda prev_pos: prev_pos <= starts[first]
                )
                return (acc[name] + size(unseen)).alias(name)

            def score_run(counts: Column) -> Column:
                dice = (
                    2 * counts["shared"] / (counts["distinct"] + size(template_bigrams))
                )
                labels = template["license"], template["family"]
                entry = array(
                    struct(
                        -dice, -counts["shared"], *labels, last - first + 1, first, last
                    )
                ).cast(_RUNS_SCHEMA)
                matches = when(
                    (dice >= threshold) & (dice > acc["best"]),
                    concat(acc["found"], entry),
                )
                best_dice = greatest(acc["best"], dice)
                return struct(
                    counts["distinct"],
                    counts["shared"],
                    best_dice,
                    matches.otherwise(acc["found"]),
                )

            return let(
                struct(update_count("distinct"), update_count("shared")), score_run
            )

        # The bigram ending at the first word starts before the run, so subtract it from the initial counts.
        boundary_shared = array_contains(
            template_bigrams, text["bigrams"][starts[first]]
        ).cast("int")
        initial = struct(
            lit(-1), -boundary_shared, lit(0.0), array().cast(_RUNS_SCHEMA)
        ).cast(_ACCUMULATOR_SCHEMA)
        return aggregate(sequence(first, end_bound), initial, extend_run)["found"]

    def collect_runs(sentences: Column) -> Column:
        def runs_starting_at(_: Column, first: Column) -> Column:
            def scan_if_shared(first_shared: Column) -> Column:
                end_bound = _find_run_end_bound(
                    text, first, first_shared, size(template_bigrams) / min_overlap
                )
                return when(
                    size(first_shared) > 0, scan_runs(sentences, first, end_bound)
                )

            first_bigrams = F.slice(
                text["bigrams"], starts[first] + 2, starts[first + 1] - starts[first]
            )
            return let(
                F.filter(
                    first_bigrams,
                    lambda bigram: array_contains(template_bigrams, bigram),
                ),
                scan_if_shared,
            )

        return flatten(array_compact(transform(sentences, runs_starting_at)))

    return let(
        transform(sequence(lit(0), size(starts) - 2), index_sentence), collect_runs
    )


def _find_run_end_bound(
    text: Column, first: Column, first_shared: Column, max_bigrams: Column
) -> Column:
    """Find an upper bound on the index of a run's last sentence by exponential search.

    The search stops at the end of the text, or once the sentences after ``first`` have more than
    ``max_bigrams`` distinct bigrams or contain every bigram in ``first_shared``.
    """
    starts = text["starts"]
    max_index = size(starts) - 2

    def should_stop(tail_bigrams: Column) -> Column:
        return (size(tail_bigrams) > max_bigrams) | forall(
            first_shared, lambda bigram: array_contains(tail_bigrams, bigram)
        )

    def probe(bound: Column, exponent: Column) -> Column:
        last = least(first + F.pow(lit(2), exponent), max_index).cast("int")
        tail_bigrams = F.slice(
            text["bigrams"],
            starts[first + 1] + 2,
            starts[last + 1] - starts[first + 1] - 1,
        )
        return coalesce(
            bound,
            when(
                (last == max_index) | let(array_distinct(tail_bigrams), should_stop),
                last,
            ),
        )

    return aggregate(sequence(lit(0), lit(31)), lit(None).cast("int"), probe)
