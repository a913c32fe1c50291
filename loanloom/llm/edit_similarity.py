"""Exact edit similarity check that computes the quadratic distance only when cheaper bounds are inconclusive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    shiftright,
    sort_array,
    startswith,
    struct,
    substr,
    transform,
    when,
)

# These lengths affect performance only, never the result. For short texts, the bounds cost more than the distance.
SHORT_TEXT = 160
PIECE_LENGTHS = (3, 4, 5)
ANCHOR_LENGTH, LONGEST_ANCHOR = 10, 24
ANCHOR_STRIDE = 16

_SIDES = ("one", "another")


def with_verdict(pairs: DataFrame, criterion: int | Column) -> DataFrame:
    """Replace the text columns ``one`` and ``another`` with ``is_alike``: whether they meet a similarity threshold.

    ``criterion`` is either the threshold percentage or, for reuse across DataFrames, a column built by :func:`is_alike`.
    """
    is_similar = (
        criterion
        if isinstance(criterion, Column)
        else is_alike(*map(col, _SIDES), criterion)
    )
    return pairs.select(*pairs.drop(*_SIDES).columns, is_similar.alias("is_alike"))


def is_alike(one: Column, another: Column, percent: int, likely: bool = True) -> Column:
    """Return whether the edit similarity of two texts is at least ``percent``.

    ``likely`` only selects which bound is evaluated first: the one that confirms a match or the one that rules it out.
    """
    scaled_budget = greatest(F.length(one), F.length(another)).cast("long") * (
        100 - percent
    )
    # Put the longer text first, since it has more segments that can fail to match.
    is_longer = octet_length(one) >= octet_length(another)
    ordered = when(is_longer, one).otherwise(another), when(
        is_longer, another
    ).otherwise(one)
    allowed = call_function("div", scaled_budget, lit(100)).cast("int")
    return _let(partial(_is_within_distance, likely=likely), *ordered, allowed)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once regardless of how often the body references it."""
    bindings = struct(*(value.alias(f"_{index}") for index, value in enumerate(values)))
    return transform(
        array(bindings),
        lambda row: body(*(row[f"_{index}"] for index in range(len(values)))),
    )[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _is_within_distance(
    one: Column, another: Column, allowed: Column, likely: bool
) -> Column:
    def check_distance(one: Column, another: Column) -> Column:
        return _distance(one, another, allowed) >= 0

    def check_without_common_suffix(one: Column, another: Column) -> Column:
        return _strip_common_prefix(check_distance, reverse(one), reverse(another))

    anchor_check = when(
        _let(
            _anchored_distance_bound,
            one.cast("binary"),
            another.cast("binary"),
            allowed,
        )
        <= allowed,
        True,
    )
    segment_check = _let(
        partial(_check_around_common_substring, one, another, allowed),
        _to_single_byte_chars(one),
        _to_single_byte_chars(another),
    )
    bound_checks = (
        (anchor_check, segment_check) if likely else (segment_check, anchor_check)
    )
    result = coalesce(
        *bound_checks, _strip_common_prefix(check_without_common_suffix, one, another)
    )
    return when(
        octet_length(one) <= SHORT_TEXT, check_distance(one, another)
    ).otherwise(result)


def _distance(one: Column, another: Column, limit: Column) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds ``limit``."""
    return call_function("levenshtein", one, another, limit)


def _byte_substring(data: Column, at: Column, size: Column) -> Column:
    """Return a byte range as a string. Unlike character offsets, byte offsets need no scan from the start."""
    return substr(data, at, size).cast("string")


def _anchored_distance_bound(one: Column, another: Column, allowed: Column) -> Column:
    """Bound the edit distance of two UTF-8 texts by splitting them at shared anchors and summing over the chunks.

    Any split gives an upper bound. This one is tight for near-duplicates, at a fraction of the cost. The search window
    grows with the gap since the last split, and so does the anchor length, to avoid accidental matches.
    Counting stops once the edits exceed ``allowed``.
    """

    def split_at(state: Column, at: Column, other_at: Column) -> Column:
        def add_chunk_edits(chunk: Column, other_chunk: Column) -> Column:
            is_worth_comparing = F.length(chunk) <= 2 * (
                allowed - state["edits"] + ANCHOR_STRIDE
            )
            chunk_edits = when(chunk == other_chunk, 0)
            chunk_edits = chunk_edits.when(
                is_worth_comparing,
                _distance(chunk, other_chunk, allowed - state["edits"]),
            )
            return _let(
                lambda edits: when(edits >= 0, state["edits"] + edits).otherwise(
                    allowed + 1
                ),
                chunk_edits,
            )

        chunk = _byte_substring(one, state["at"], at - state["at"])
        other_chunk = _byte_substring(
            another, state["its_at"], other_at - state["its_at"]
        )
        return _named_struct(
            at=at, its_at=other_at, edits=_let(add_chunk_edits, chunk, other_chunk)
        )

    def advance(state: Column, at: Column) -> Column:
        def match_anchor(anchor: Column, window: Column) -> Column:
            is_aligned = (
                _byte_substring(another, state["its_at"] + gap, octet_length(anchor))
                == anchor
            )
            other_at = state["its_at"] + when(is_aligned, gap).otherwise(
                _byte_offset_of(anchor, window)
            )
            return when(
                window.contains(anchor), _let(partial(split_at, state, at), other_at)
            ).otherwise(state)

        gap = at - state["at"]
        anchor = _byte_substring(
            one,
            at,
            least(
                greatest(shiftright(gap, 2), lit(ANCHOR_LENGTH)), lit(LONGEST_ANCHOR)
            ),
        )
        window_size = least(
            shiftright(gap.cast("long") * gap, 2), gap + allowed + LONGEST_ANCHOR
        ).cast("int")
        next_state = _let(
            match_anchor, anchor, _byte_substring(another, state["its_at"], window_size)
        )
        is_continuation_byte = substr(one, at, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when((state["edits"] > allowed) | is_continuation_byte, state).otherwise(
            next_state
        )

    def finish(state: Column) -> Column:
        final_state = split_at(state, octet_length(one) + 1, octet_length(another) + 1)
        return when(state["edits"] > allowed, state).otherwise(final_state)["edits"]

    anchor_positions = sequence(
        lit(1), greatest(octet_length(one) - ANCHOR_LENGTH, lit(1)), lit(ANCHOR_STRIDE)
    )
    return aggregate(
        anchor_positions,
        _named_struct(at=lit(1), its_at=lit(1), edits=lit(0)),
        advance,
        finish,
    )


def _byte_offset_of(anchor: Column, text: Column) -> Column:
    return octet_length(call_function("substring_index", text, anchor, lit(1)))


def _check_around_common_substring(
    one: Column, another: Column, allowed: Column, narrow: Column, its_narrow: Column
) -> Column:
    """Check the distance using only the text before and after a common substring. Return null if inconclusive.

    An alignment that matches the substring to its copy at any point can match all of it at no extra cost. Any other
    alignment pays for the substring's unique segments on top of the unmatched segments around it. If that exceeds
    ``allowed``, only alignments of the first kind need to be considered.
    """

    def check_around(substring: Column) -> Column:
        at = substring["at"]
        other_at = substring["its_at"]
        length = substring["length"]
        sides = (one, at), (another, other_at)
        prefixes = [substr(text, lit(1), start - 1) for text, start in sides]
        suffixes = [substr(text, start + length) for text, start in sides]

        def build_pair(texts: list[Column], unmatched: Column) -> Column:
            size, other_size = map(F.length, texts)
            return _named_struct(
                size=size,
                least=greatest(unmatched, F.abs(size - other_size)),
                one=texts[0],
                another=texts[1],
            )

        def check_budget(prefix_unmatched: Column, suffix_unmatched: Column) -> Column:
            remaining = allowed - prefix_unmatched - suffix_unmatched
            is_common = (length > 0) & (
                substr(one, at, length) == substr(another, other_at, length)
            )
            lookbehind = other_at - at - _min_shift(one, another, allowed)
            is_conclusive = is_common & (
                _count_unique_segments(
                    its_narrow,
                    other_at,
                    length,
                    lookbehind,
                    allowed - lookbehind,
                    remaining,
                )
                > remaining
            )
            affix_pairs = sort_array(
                array(
                    build_pair(prefixes, prefix_unmatched),
                    build_pair(suffixes, suffix_unmatched),
                )
            )
            return (remaining >= 0) & when(
                is_conclusive,
                _let(partial(_is_total_within_distance, allowed), affix_pairs),
            )

        count_unmatched = partial(
            _count_unmatched_segments, narrow, its_narrow, allowed
        )
        return _let(
            check_budget, count_unmatched(end=at), count_unmatched(start=at + length)
        )

    return _let(
        check_around,
        _let(
            _find_common_substring,
            narrow.cast("binary"),
            its_narrow.cast("binary"),
            allowed,
        ),
    )


def _is_total_within_distance(allowed: Column, pairs: Column) -> Column:
    """Return whether two text pairs need at most ``allowed`` edits in total. ``least`` is each pair's lower bound."""

    def consume_budget(budget: Column, pair: Column) -> Column:
        def get_remaining_budget(distance: Column) -> Column:
            return when(distance >= 0, budget + pair["least"] - distance).otherwise(-1)

        distance = _distance(pair["one"], pair["another"], budget + pair["least"])
        return when(budget >= 0, _let(get_remaining_budget, distance)).otherwise(-1)

    return (
        aggregate(
            pairs, allowed - pairs[0]["least"] - pairs[1]["least"], consume_budget
        )
        >= 0
    )


def _find_common_substring(one: Column, another: Column, allowed: Column) -> Column:
    """Find a common byte substring whose positions, ``at`` and ``its_at``, differ by a shift that ``allowed`` permits.

    Its ``length`` is zero if none is found. The first and last bytes are excluded, since the conversion to single-byte
    characters may have made them equal.
    """
    shift = _min_shift(one, another, allowed)
    size = F.length(one)

    def extend_match(at: Column, other_at: Column) -> Column:
        def matches_before(count: Column) -> Column:
            return substr(one, at - count, count) == substr(
                another, other_at - count, count
            )

        def matches_after(count: Column) -> Column:
            return substr(one, at, count) == substr(another, other_at, count)

        def build_match(before: Column, after: Column) -> Column:
            return _named_struct(
                at=at - before + 1,
                its_at=other_at - before + 1,
                length=before + after - 2,
            )

        before = _bisect_max_length(matches_before, least(at, other_at) - 1)
        return _let(
            build_match,
            before,
            _bisect_max_length(
                matches_after, least(size - at, F.length(another) - other_at) + 1
            ),
        )

    def probe(state: Column, fraction: Column) -> Column:
        at = (size * fraction).cast("int") + 1
        start = greatest(at + shift, lit(1))
        anchor = _byte_substring(one, at, lit(LONGEST_ANCHOR))
        window = _byte_substring(
            another, start, at + shift + allowed + LONGEST_ANCHOR - start
        )
        substring = _let(extend_match, at, start + _byte_offset_of(anchor, window))
        return when(
            (state["length"] == 0) & window.contains(anchor), substring
        ).otherwise(state)

    return aggregate(
        lit([0.5, 0.25, 0.75]),
        _named_struct(at=lit(1), its_at=lit(1), length=lit(0)),
        probe,
    )


def _count_unique_segments(
    text: Column,
    start: Column,
    length: Column,
    lookbehind: Column,
    lookahead: Column,
    limit: Column,
) -> Column:
    """Count the segments of a substring that do not recur in the single-byte ``text`` within the given window."""

    def count_unique(
        padded: Column,
        data: Column,
        lookbehind: Column,
        lookahead: Column,
        end: Column,
        limit: Column,
    ) -> Column:
        def is_repeated(at: Column, size: int) -> Column:
            segment = _byte_substring(data, at, lit(size))
            preceding = _byte_substring(padded, at, lookbehind + (size - 1))
            following = _byte_substring(data, at + 1, lookahead + (size - 1))
            return preceding.contains(segment) | following.contains(segment)

        return _count_missing_segments(is_repeated, start, end, limit)

    return _let(
        count_unique,
        _left_pad_bytes(text, lookbehind),
        text.cast("binary"),
        lookbehind,
        lookahead,
        start + length,
        limit,
    )


def _min_shift(one: Column, another: Column, allowed: Column) -> Column:
    return shiftright(F.length(another) - F.length(one) - allowed + 1, 1)


def _to_single_byte_chars(text: Column) -> Column:
    """Map each character to one byte, since slicing bytes is much faster. This can only make more segments match."""
    return when(F.length(text) == octet_length(text), text).otherwise(
        regexp_replace(text, r"\P{ASCII}", "?")
    )


def _left_pad_bytes(text: Column, places: Column) -> Column:
    return concat(repeat(lit(" "), places), text).cast("binary")


def _count_unmatched_segments(
    one: Column | str = "one",
    another: Column | str = "another",
    allowed: Column | str = "allowed",
    start: Column | int = 1,
    end: Column | None = None,
) -> Column:
    """Count the segments of ``one``, or of a range of it, with no match in ``another`` at a shift ``allowed`` permits.

    Segments do not overlap, so each unmatched one costs a separate edit. Shifting a segment by ``d`` takes ``|d|``
    edits before it and the remaining length difference after it, which leaves at most ``allowed + 1`` positions.
    """
    one, another, allowed = (
        col(value) if isinstance(value, str) else value
        for value in (one, another, allowed)
    )

    def count_unmatched(
        data: Column, padded: Column, allowed: Column, end: Column
    ) -> Column:
        def is_found(at: Column, size: int) -> Column:
            return _byte_substring(padded, at, allowed + size).contains(
                _byte_substring(data, at, lit(size))
            )

        return _count_missing_segments(is_found, lit(start), end, allowed)

    padded = _left_pad_bytes(
        _to_single_byte_chars(another), -_min_shift(one, another, allowed)
    )
    return _let(
        count_unmatched,
        _to_single_byte_chars(one).cast("binary"),
        padded,
        allowed,
        F.length(one) + 1 if end is None else end,
    )


def _count_missing_segments(
    is_found: Callable[[Column, int], Column], start: Column, end: Column, limit: Column
) -> Column:
    """Count the segments in ``[start, end)`` that are not found, stopping once the count exceeds ``limit``.

    Each segment is as short as possible and the next starts right after it, which yields more than any fixed length.
    """
    min_size, *larger_sizes = PIECE_LENGTHS

    def advance(state: Column, _: Column) -> Column:
        at, count = state["at"], state["count"]
        result = when((count > limit) | (at > end - min_size), state)
        result = result.when(
            ~is_found(at, min_size), _named_struct(at=at + min_size, count=count + 1)
        )
        for size in larger_sizes:
            result = result.when(
                ~is_found(at, size) & (at <= end - size),
                _named_struct(at=at + size, count=count + 1),
            )
        return result.otherwise(_named_struct(at=at + min_size, count=count))

    steps = sequence(start, end, lit(min_size))
    return aggregate(steps, _named_struct(at=start, count=lit(0)), advance)["count"]


def _strip_common_prefix(
    body: Callable[[Column, Column], Column], one: Column, another: Column
) -> Column:
    """Apply ``body`` to two texts without their common prefix. The edit distance is the same but cheaper to compute."""

    def strip_and_apply(one: Column, another: Column) -> Column:
        def prefix_matches(count: Column) -> Column:
            return startswith(one, substr(another, lit(1), count))

        def apply_to_suffixes(prefix_length: Column) -> Column:
            return _let(
                body, substr(one, prefix_length + 1), substr(another, prefix_length + 1)
            )

        return _let(
            apply_to_suffixes,
            _bisect_max_length(prefix_matches, least(F.length(one), F.length(another))),
        )

    return _let(strip_and_apply, one, another)


def _bisect_max_length(
    predicate: Callable[[Column], Column], max_length: Column
) -> Column:
    """Binary search for the greatest length up to ``max_length`` that satisfies ``predicate``."""

    def halve_range(bounds: Column, _: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        middle = high - shiftright(high - low, 1)
        return when(predicate(middle), _named_struct(low=middle, high=high)).otherwise(
            _named_struct(low=low, high=middle - 1)
        )

    steps = sequence(lit(0), floor(log2(max_length + 1)))
    return aggregate(steps, _named_struct(low=lit(0), high=max_length), halve_range)[
        "low"
    ]
