"""Column expression helpers that run in near-linear time on long texts with many matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    conv,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

_CONTEXT_CHARS = 40
_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a `let`-bound integer array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    passes = sequence(lit(0), floor(log2(greatest(size(values), lit(1)))))
    strides = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
    return aggregate(strides, values.cast("array<int>"), scan_step)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches with their offsets and context.

    Each has `start` and `end` in code points, its `value`, and `before` and `after` context that
    stops at the adjacent match. The result is null if there are no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            let(end_deltas, lambda bound: prefix_scan(bound, lambda a, b: a + b)),
            build_match,
        )

    def locate_matches(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(size(values) > 0, match_structs)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans in `text`. `spans` is a `let`-bound array sorted by `start` and may overlap."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        # Spark scans from the start of a string to find a code point, so slice by chunk first.
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return when(
                end > start,
                substring(chunk_text, start % _CHUNK_CHARS + 1, end - start),
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = when(span["end"] > prev_end, replacement(span))
            return concat_ws("", slice_text(prev_end, span["start"]), mask)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, build_segment), tail)

    def replace_in_chunks(chunks: Column) -> Column:
        max_ends = prefix_scan(spans["end"], lambda a, b: greatest(a, b))
        return let(max_ends, lambda bound: rebuild_text(chunks, bound))

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return when(size(spans) > 0, let(text_chunks, replace_in_chunks)).otherwise(text)


def extract_digits(value: Column) -> Column:
    """Remove every character except the digits 0 to 9."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether a string has 12 to 19 digits that pass the Luhn checksum for card numbers."""

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_digits(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(extract_digits(value), validate_digits)


def passes_mod97(value: Column) -> Column:
    """Return whether a string of upper-case letters, digits and spaces passes IBAN mod-97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(regexp_replace(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
