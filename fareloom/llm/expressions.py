"""Helpers for array expressions whose cost must stay linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    lit,
    sequence,
    size,
    substring,
    transform,
)

_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0, with the overall total appended.

    Appending to an array copies it, so results are accumulated in small blocks.
    """

    def append_running_total(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(0), size(array), lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_block_totals(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return aggregate(totals, F.array(lit(0)), append_running_total)

    def scan_blocks(blocks: Column, prefixes: Column) -> Column:
        scans = transform(
            blocks,
            lambda block, i: aggregate(
                block, F.array(prefixes[i]), append_running_total
            ),
        )
        return flatten(
            transform(scans, lambda scan: F.slice(scan, 1, _SCAN_BLOCK_SIZE))
        )

    return let(
        let(values, split_into_blocks),
        lambda blocks: let(
            scan_block_totals(blocks), lambda prefixes: scan_blocks(blocks, prefixes)
        ),
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32. Unlike UTF-8, its fixed four bytes per code point allow indexing without a scan."""
    return encode(text, "UTF-32")


def between(utf32_bytes: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based code point range ``[start, end)`` from the output of ``encode_utf32``."""
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK),
            substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )
