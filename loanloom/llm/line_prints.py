"""Line fingerprints for near-duplicate detection: four independent SimHashes and a sample of n-grams.

Fingerprints are computed once per distinct line, using only DataFrame functions.
"""

from itertools import chain, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    concat,
    count,
    expr,
    first,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

SIMHASH_COLUMNS = [f"simhash_{number}" for number in range(4)]
# Together these hashes identify a line, with negligible collision risk even across trillions of lines.
DIGEST_COLUMNS = ["digest", "check"]
# Features are sampled from the whole line by lowest hash. The cap keeps each bit count within a byte, so one sum
# can count eight bit positions.
MAX_SIMHASH_FEATURES = 127
MAX_NGRAMS = 32
# The lowest-hash n-gram and one in this many others are also SimHash features, to capture word order and short words.
NGRAMS_PER_FEATURE = 4
SHORT_LINE_LENGTH = 64
LINE_PADDING = "   "

_BYTE_ONES = 0x0101_0101_0101_0101


class FeaturePatterns(NamedTuple):
    """Regexes whose first group captures a SimHash feature (``voters``) or an n-gram (``grams``) of a padded line."""

    voters: str
    grams: str


# All character 3-grams and all character 6-grams.
SHORT_LINE_PATTERNS = FeaturePatterns(r"(?s)(?=(.{3}))", r"(?s)(?=(.{6}))")
# Features are words, excluding very short ones that would make all lines look similar. N-grams are the ten characters
# around each space. In long runs without spaces, certain characters act as anchors instead. Words too short for that
# are skipped in a single regex step.
LONG_LINE_PATTERNS = FeaturePatterns(
    r"([^ ]{4,12})",
    r"(?s)(?:(?<= )[!-\uD7FF]{0,15}+ | |[ae0\P{ASCII}](?<=[^ ]{16}))(?<=(?=(.{10})).{5})",
)


def explode_lines(documents: DataFrame) -> DataFrame:
    """Return each lower-cased ``line`` containing a letter or digit, keyed by ``place`` (document ID and line number).

    Documents without an ID are skipped.
    """
    lines_df = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Fast path: most lines have a letter near the start, so queries that only need ``place`` can skip lower-casing.
    has_alphanumeric = substring("line", 1, 8).rlike("[A-Za-z0-9]") | lower(
        "line"
    ).rlike(r"[\p{L}\p{N}]")
    valid_df = lines_df.filter(col("doc_id").isNotNull() & has_alphanumeric)
    return valid_df.select(
        struct("doc_id", "line_no").alias("place"), lower("line").alias("line")
    )


def normalize_line(line: Column) -> Column:
    """Collapse whitespace in a lower-cased line and strip full stops and commas from the ends of words."""
    # regexp_replace is slow, and most lines are already single-spaced.
    has_irregular_whitespace = line.rlike(r"[\s\p{Z}&&[^ ]]") | line.contains("  ")
    normalized = concat(
        when(
            has_irregular_whitespace, regexp_replace(line, r"[\s\p{Z}]+", " ")
        ).otherwise(line),
        lit(" "),
    )
    for punctuation in ".,":
        normalized = replace(normalized, lit(f"{punctuation} "), lit(" "))
    return trim(normalized)


def compute_line_digests(documents: DataFrame) -> DataFrame:
    """Return each line's normalized text (``form``) and ``DIGEST_COLUMNS``, keyed by ``place``."""
    normalized_df = explode_lines(documents).select(
        "place", normalize_line(col("line")).alias("form")
    )
    return normalized_df.withColumns(
        {"digest": xxhash64("form"), "check": xxhash64(lit(1), "form")}
    )


def fingerprints(lines: DataFrame, similarity_percent: int) -> DataFrame:
    """Deduplicate ``lines`` by digest and fingerprint each distinct line.

    Each row has the line's ``node`` ID, first ``place``, occurrence count (``uses``) and ``length``, along with a
    fingerprint ID (``print``), the ``SIMHASH_COLUMNS`` and ``grams``.

    Fingerprint IDs are even, except that a short line that could be ``similarity_percent`` percent similar to a long
    line gets a second fingerprint with an odd ID.
    """
    distinct_df = lines.groupBy(*DIGEST_COLUMNS).agg(
        F.min("place").alias("place"),
        count("*").alias("uses"),
        first("form").alias("form"),
    )
    distinct_df = distinct_df.withColumns(
        {"node": monotonically_increasing_id(), "length": length("form")}
    )
    short_line_flags = (
        when(col("length") > SHORT_LINE_LENGTH, lit([False]))
        .when(
            col("length") > SHORT_LINE_LENGTH * similarity_percent // 100,
            lit([True, False]),
        )
        .otherwise(lit([True]))
    )
    sampled_ngrams = F.filter(
        "grams", lambda ngram, index: (ngram % NGRAMS_PER_FEATURE == 0) | (index == 0)
    )
    features = F.slice(
        sort_array(
            array_union(
                _hash_features(SHORT_LINE_PATTERNS.voters, LONG_LINE_PATTERNS.voters),
                sampled_ngrams,
            )
        ),
        1,
        MAX_SIMHASH_FEATURES,
    )
    line_columns = [*DIGEST_COLUMNS, "node", "place", "uses", "length"]
    features_df = (
        distinct_df.select("*", posexplode(short_line_flags).alias("scale", "is_brief"))
        .withColumn(
            "grams",
            sort_array(
                array_distinct(
                    _hash_features(SHORT_LINE_PATTERNS.grams, LONG_LINE_PATTERNS.grams)
                )
            ),
        )
        .select(
            *line_columns,
            expr("2 * node + scale AS print"),
            F.slice("grams", 1, MAX_NGRAMS),
            features,
        )
        .toDF(*line_columns, "print", "grams", "voters")
    )
    # The grouping keys include the digests, so the aggregation reuses the existing partitioning and avoids a shuffle.
    return _compute_simhashes(features_df, [*line_columns, "print", "grams"])


def _hash_features(short_line_pattern: str, long_line_pattern: str) -> Column:
    padded = concat(lit(LINE_PADDING), "form", lit(LINE_PADDING))
    short_matches, long_matches = (
        regexp_extract_all(padded, lit(pattern))
        for pattern in (short_line_pattern, long_line_pattern)
    )
    matches = when(col("is_brief"), short_matches).otherwise(long_matches)
    return transform(
        matches, lambda feature: shiftright(xxhash64(feature), 32).cast("int")
    )


def _compute_simhashes(features_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute SimHashes from the features in ``voters``. A bit is set if over half of the feature hashes set it."""
    # Process three features at a time: a full adder yields each bit's count as sum (``ones``) and carry (``twos``).
    triples_df = features_df.selectExpr(
        "*", "explode(sequence(0, greatest(size(voters) - 1, 0), 3)) AS at"
    )
    triples_df = triples_df.selectExpr(
        *keys,
        *(
            f"get(voters, at + {offset}) AS {feature}"
            for offset, feature in enumerate("abc")
        ),
    )

    def build_hash_exprs(seed: int, name: str) -> list[str]:
        nullable_exprs = (
            f"if({feature} IS NULL, 0L, xxhash64({feature}, {seed})) AS {name}_{feature}"
            for feature in "bc"
        )
        return [f"xxhash64(a, {seed}) AS {name}_a", *nullable_exprs]

    def build_adder_exprs(name: str) -> list[str]:
        a, b, c = (f"{name}_{feature}" for feature in "abc")
        return [
            f"{a} ^ {b} ^ {c} AS {name}_ones",
            f"({a} & {b}) | ({c} & ({a} | {b})) AS {name}_twos",
        ]

    def count_set_bits(name: str, bit: int) -> Column:
        ones, twos = (
            f"(shiftright({name}_{digit}, {bit}) & {_BYTE_ONES}L)"
            for digit in ("ones", "twos")
        )
        return expr(f"sum({ones} | shiftleft({twos}, 1)) AS {name}_{bit}")

    feature_count_expr = "if(b IS NULL, 1, if(c IS NULL, 2, 3)) AS present"
    hashed_df = triples_df.selectExpr(
        *keys,
        feature_count_expr,
        *chain(*starmap(build_hash_exprs, enumerate(SIMHASH_COLUMNS))),
    )
    hashed_df = hashed_df.selectExpr(
        *keys, "present", *chain(*map(build_adder_exprs, SIMHASH_COLUMNS))
    )
    # With this bias added, a byte counter reaches 64 if and only if a majority of the features set its bit.
    bias = expr(f"(63 - sum(present) div 2) * {_BYTE_ONES}L AS head_start")
    bit_counts_df = hashed_df.groupBy(*keys).agg(
        bias,
        *(count_set_bits(name, bit) for name in SIMHASH_COLUMNS for bit in range(8)),
    )

    def build_majority_expr(name: str) -> str:
        bits = (
            f"shiftleft(shiftright({name}_{bit} + head_start, 6) & {_BYTE_ONES}L, {bit})"
            for bit in range(8)
        )
        return f"{' | '.join(bits)} AS {name}"

    return bit_counts_df.selectExpr(*keys, *map(build_majority_expr, SIMHASH_COLUMNS))
