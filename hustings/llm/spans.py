"""Column expressions that find, merge and replace spans of a text.

A span is a struct of 0-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
Spark indexes into a string by scanning it and appends to an array by copying it. Both are done in
blocks here to stay efficient on long texts with many spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running sum or maximum (``combine``) of non-negative integers."""

    def append(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan(elements: Column) -> Column:
        return aggregate(elements, array(lit(0)), append)

    def scan_block(start: Column) -> Column:
        indices = sequence(start, least(start + _BLOCK - 1, size(values)))
        return scan(array_compact(transform(indices, lambda i: get(values, i))))

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, _BLOCK), lambda value: combine(carry, value)
            )

        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry))

    block_starts = sequence(lit(0), size(values), lit(_BLOCK))
    return concat(array(lit(0)), let(transform(block_starts, scan_block), merge_blocks))


def find_spans(text: Column, pattern: str | Column) -> Column:
    """Return the spans of a pattern's leftmost non-overlapping matches, each with its ``value``."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        strides = transform(matches, lambda value, i: length(gaps[i]) + length(value))

        def build_spans(ends: Column) -> Column:
            return transform(
                matches,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                ),
            )

        return let(let(strides, lambda bound: prefix_scan(bound, add)), build_spans)

    def locate_if_nonempty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: locate_matches(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Return ``body(spans, max_ends)``; ``max_ends[i]`` is the max end of the first ``i`` spans."""

    def bind(bound_spans: Column) -> Column:
        max_ends = let(bound_spans["end"], lambda ends: prefix_scan(ends, greatest))
        return let(max_ends, lambda bound_max_ends: body(bound_spans, bound_max_ends))

    return let(spans, bind)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge(spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when((i == 0) | (span["start"] > max_ends[i]), i)

        def build_merged_spans(group_starts: Column) -> Column:
            return transform(
                group_starts,
                lambda first_idx, i: struct(
                    spans[first_idx]["start"].alias("start"),
                    max_ends[coalesce(get(group_starts, i + 1), size(spans))].alias(
                        "end"
                    ),
                ),
            )

        return let(
            array_compact(transform(spans, mark_group_start)), build_merged_spans
        )

    return with_running_max_end(spans, merge)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``replacement`` field. Spans must be sorted by start.

    Overlapping spans are all removed, and only the first one's replacement is inserted.
    """

    def rewrite(blocks: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = _substring_from_blocks(blocks, max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i],
                concat(preceding_text, span["replacement"]),
            )

        tail = _substring_from_blocks(
            blocks, element_at(max_ends, -1), size(blocks) * _BLOCK
        )
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK}}}+"), 0),
        lambda blocks: with_running_max_end(
            spans, lambda spans, max_ends: rewrite(blocks, spans, max_ends)
        ),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    block_indices = sequence((start / _BLOCK).cast("int"), (end / _BLOCK).cast("int"))
    joined = array_join(transform(block_indices, lambda i: get(blocks, i)), "")
    return substring(joined, start % _BLOCK + 1, end - start)
