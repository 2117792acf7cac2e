"""Column expressions over arrays of spans: structs with a ``start`` and an exclusive ``end``.

All expressions operate per row, in near-linear time in the text length and number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    fields = {"start": start, "end": end, **extra_fields}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def spans_or_empty(spans: str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        strides = F.transform(
            exponents, lambda exponent: F.pow(2, exponent).cast("int")
        )
        return F.aggregate(strides, array, scan_step)

    return let(values, scan)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their start and end offsets in any order."""

    def merge_sorted(sorted_starts: Column, sorted_ends: Column) -> Column:
        merged_starts = F.filter(
            sorted_starts,
            lambda pos, i: F.coalesce(pos > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            sorted_ends,
            lambda pos, i: F.coalesce(pos < F.get(sorted_starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    return let(
        F.sort_array(starts),
        lambda sorted_starts: let(
            F.sort_array(ends),
            lambda sorted_ends: merge_sorted(sorted_starts, sorted_ends),
        ),
    )


def gaps(spans: Column, size: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans. Gaps may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(size))
    return F.zip_with(starts, ends, lambda start, end: span(start, end))


def span_length(span_col: Column) -> Column:
    return span_col["end"] - span_col["start"]


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + span_length(x)
    )


def remove_elements_in_spans(elements: Column, spans: Column) -> Column:
    """Remove the array elements whose indexes fall within the sorted, disjoint spans."""

    def concat_gap_elements(array: Column) -> Column:
        gap_spans = gaps(spans, F.size(array))
        return F.flatten(
            F.transform(
                gap_spans, lambda gap: F.slice(array, gap.start + 1, span_length(gap))
            )
        )

    return let(elements, concat_gap_elements)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as code point spans with a ``value`` field."""

    def to_spans(values: Column) -> Column:
        preceding_texts = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            preceding_texts, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda value, end: span(end - F.length(value), end, value=value),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so :func:`slice_fixed_width` can slice it without scanning."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Return code points ``start`` to ``end`` of text encoded by :func:`to_fixed_width`."""
    byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")
