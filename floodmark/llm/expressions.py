"""Column expressions for text spans that run in time linear in the text length, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions.columns import let

_SCAN_BLOCK = 128

# Spark's UTF-32 is big-endian, and decoding strips one leading byte order mark.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an integer array under ``combine``, starting from zero.

    Appending to an array copies it, so the array is scanned in small blocks.
    """

    def scan(array: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(array, F.array(initial), accumulate)

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 1, F.size(block)),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    Each match has its ``value``, its ``start`` and ``end`` offsets in code points, and up to
    ``context_chars`` characters ``before`` and ``after`` it, stopping at any adjacent match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, i: Column, gap_offsets: Column) -> Column:
            start = gap_offsets[i] + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            exclusive_scan(lengths, lambda acc, x: acc + x),
            lambda gap_offsets: F.transform(
                values, lambda value, i: build_match(value, i, gap_offsets)
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )


def max_preceding_ends(spans: Column) -> Column:
    """Return, for each span, the maximum end of the preceding spans. Spans must be sorted by start."""
    return exclusive_scan(spans["end"], F.greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        char_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), char_bytes), "UTF-32")

    def rebuild_text(sorted_spans: Column, utf32: Column, prev_ends: Column) -> Column:
        def build_part(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= prev_ends[i],
                F.concat(
                    slice_text(utf32, prev_ends[i], span.start), replacement(span)
                ),
            )

        parts = F.transform(sorted_spans, build_part)
        return F.concat(
            F.array_join(parts, ""),
            slice_text(utf32, F.array_max(sorted_spans["end"]), F.length(text)),
        )

    def replace_all(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan all the preceding text.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        return let(
            utf32,
            lambda data: let(
                max_preceding_ends(sorted_spans),
                lambda ends: rebuild_text(sorted_spans, data, ends),
            ),
        )

    return let(
        spans,
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, replace_all(sorted_spans)
        ).otherwise(text),
    )
