"""Level-wise collocation mining with relational operations (SETM).

An occurrence relation has one row per piece (a text segment delimited by punctuation or line breaks) and position at
which a phrase of a given length starts. A grouped count finds the frequent phrases, a semi-join keeps their
occurrences, and a merge join with the occurrences at the next position generates the candidates of the next length.

Each relation is stored sorted, in compressed blocks of whole pieces, so the merge join is local to a block. Only each
block's distinct groups are shuffled by phrase, which avoids skew: even the most frequent word has one row per block.

Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational Databases", ICDE 1995.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    transform,
    xxhash64,
)

from loanloom.llm.arrays import find_words, offsets_to_row_indices, slice_by_text_bytes
from loanloom.llm.staging import (
    PROMPT_CLEANUP,
    join_lookup,
    map_batches,
    measured,
    spread,
)
from loanloom.runtime import new_scratch_path, settings_supplied, written

UNKNOWN_LANGUAGE = "und"
# Delimiter bytes: PIECE_ENDS terminate a piece, while WORD_ENDS only terminate a word.
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORD_ENDS = b" \t"
SCORE_SCALE = 1_000_000

# Approximate size of the input text whose occurrences are stored in one block.
BLOCK_BYTES = 4 << 20

_IN_WORD = bytes(byte not in PIECE_ENDS + WORD_ENDS for byte in range(256))
_ENDS_PIECE = bytes(byte in PIECE_ENDS for byte in range(256))
_WORD_KEY = {"lang": "string", "word": "string"}
_PHRASE_KEY = {"head": "long", "tail": "long"}
# Blocks are few, large and already compressed, so the Parquet writer must check its buffer size after every row.
_BLOCK_FORMAT = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a longer
    one containing it has at least ``subsumed_percent`` percent of its count. At most ``top`` phrases are returned per
    language.
    """

    min_count: int = 10
    max_words: int = 3
    subsumed_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.subsumed_percent, self.top) < 1
        ):
            raise ValueError(
                "A phrase has at least two words, and the other settings must be positive."
            )


def find_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lowercased (A-Z only), split into pieces at punctuation and line breaks, and then into words at spaces and
    tabs. ``a`` is the phrase's count within pieces, including overlaps, and ``n`` is the language's total word count.
    Splitting the phrase into two parts with counts ``l`` and ``r`` scores ``a * a / (l * r)``, computed exactly and
    truncated to integer millionths. The lowest-scoring split is used, with ties going to the first. Phrases are ranked
    by descending score, then by descending ``a``, then in byte order.

    A null text is treated as empty and a null language as ``und``. Duplicate rows are counted separately, other columns
    are ignored, and empty input produces no rows. A very long text or piece is split by a single task, which needs
    about twenty times its size in memory.
    """
    spark_conf = {
        **PROMPT_CLEANUP,
        # Enable window group limit pushdown so that each task shuffles only its local top phrases per language.
        "spark.sql.optimizer.windowGroupLimitThreshold": str(config.top),
    }
    with settings_supplied(documents.sparkSession, spark_conf):
        words = build_word_occurrences(documents)
        candidates = _drop_subsumed(
            find_frequent_phrases(words, config), config.subsumed_percent
        )
        rank_window = Window.partitionBy("lang").orderBy(
            desc("cut.score"), desc("count"), "phrase"
        )
        top_phrases = (
            candidates.select(
                "lang", "phrase", "count", _min_split_score().alias("cut")
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= config.top)
            .join(
                words.select(inline("totals"))
                .groupBy("lang")
                .agg(F.sum("n").alias("n")),
                "lang",
            )
        )
        columns = (
            "lang",
            "bigint(rank) AS rank",
            "phrase",
            "count AS a",
            "cut.l",
            "cut.r",
            "n",
            "cut.score",
        )
        return written(top_phrases.selectExpr(*columns))


def build_word_occurrences(documents: DataFrame) -> DataFrame:
    """Materialize the word relation: one row per ``block``, with its ``occurrences`` and per-language ``totals``."""
    texts = spread(
        documents.select("doc_id", "text", "lang").fillna(UNKNOWN_LANGUAGE, "lang")
    ).drop("doc_id")
    schema = "occurrences binary, totals array<struct<lang string, n long>>"
    blocks = map_batches(texts, partial(_split_text_batches, BLOCK_BYTES), schema)
    return _materialize(blocks.withColumn("block", monotonically_increasing_id()))


def find_frequent_phrases(
    words: DataFrame, config: CollocationConfig
) -> list[DataFrame]:
    """Return the frequent phrases of each length, starting at one word, with an ``item`` ID and a ``count``.

    A word is keyed by ``lang`` and ``word``. A longer phrase is keyed by two item IDs: ``head`` (the phrase without
    its last word) and ``tail`` (the phrase without its first word).
    """
    relation = words.select("block", "occurrences")
    key = _WORD_KEY
    levels = []
    is_frequent = col("count") >= config.min_count
    for _ in range(1, config.max_words):
        groups = written(
            _add_global_counts(_count_candidates_by_block(relation, key), key).filter(
                is_frequent
            )
        )
        levels.append(groups.filter("is_first").select(*key, "count", "item"))
        relation = _materialize(_semi_join(relation, groups, key))
        key = _PHRASE_KEY
    last_level = (
        _count_candidates_by_block(relation, key)
        .groupBy(*key)
        .agg(F.sum("count").alias("count"))
        .filter(is_frequent)
    )
    return [
        *levels,
        written(last_level.withColumn("item", monotonically_increasing_id())),
    ]


def extend_occurrences(occurrences: pa.Table) -> pa.Table:
    """Self-join a block, pairing each occurrence (``head``) with the one at the piece's next position (``tail``).

    Rows are sorted and unique by piece and position, so the merge join only needs to compare adjacent rows.
    """
    piece, position, item = (
        occurrences[name].to_numpy() for name in ("piece", "position", "item")
    )
    heads = np.flatnonzero(
        (piece[:-1] == piece[1:]) & (position[:-1] + 1 == position[1:])
    )
    return pa.table(
        {
            "piece": piece[heads],
            "position": position[heads],
            "head": item[heads],
            "tail": item[heads + 1],
        }
    )


def _count_candidates_by_block(relation: DataFrame, key: dict[str, str]) -> DataFrame:
    """Return the ``count`` of each candidate in each ``block``."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**key, "count": "long", "block": "long"}.items()
    )
    return map_batches(relation, partial(_count_blocks, list(key)), schema)


def _add_global_counts(block_counts: DataFrame, key: dict[str, str]) -> DataFrame:
    """Give each per-block row its key's global ``count`` and ``item`` ID, and flag one row per key as ``is_first``."""
    # The hash comes first because it sorts much faster than keys with common prefixes.
    key_window = Window.partitionBy("hashed", *key)
    rows = block_counts.repartition(*key).withColumns(
        {"hashed": xxhash64(*key), "row": monotonically_increasing_id()}
    )
    totals = rows.withColumns(
        {
            "count": F.sum("count").over(key_window),
            "item": F.min("row").over(key_window),
        }
    )
    return totals.selectExpr(*key, "block", "count", "item", "item = row AS is_first")


def _semi_join(
    relation: DataFrame, frequent_df: DataFrame, key: dict[str, str]
) -> DataFrame:
    """Keep only the occurrences of frequent candidates, and tag each with its ``item`` ID."""
    cogrouped = relation.groupBy("block").cogroup(
        frequent_df.select("block", *key, "item").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, groups: _filter_frequent(list(key), block, groups),
        relation.schema,
    )


def _materialize(blocks: DataFrame) -> DataFrame:
    path = new_scratch_path(blocks.sparkSession)
    blocks.write.options(**_BLOCK_FORMAT).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def _serialize_occurrences(occurrences: pa.Table) -> pa.Array:
    """Serialize a block's rows to one binary value. Delta encoding stores the sorted piece IDs in under a bit each."""
    sink = pa.BufferOutputStream()
    dictionary_cols = occurrences.drop_columns("piece").column_names
    encodings = {
        "use_dictionary": dictionary_cols,
        "column_encoding": {"piece": "DELTA_BINARY_PACKED"},
    }
    pq.write_table(
        occurrences, sink, compression="zstd", write_statistics=False, **encodings
    )
    return pa.array([sink.getvalue().to_pybytes()])


def _load_candidates(serialized: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block into candidate occurrences: its words, or its frequent phrases extended by one word."""
    occurrences = pq.ParquetFile(serialized.as_buffer()).read(use_threads=False)
    return (
        extend_occurrences(occurrences)
        if "item" in occurrences.column_names
        else occurrences
    )


def _split_text_batches(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, block_bytes):
        words = find_words(pc.ascii_lower(batch["text"]), _IN_WORD)
        piece_ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_ENDS_PIECE), bool)
        )
        piece_offsets = np.union1d(np.searchsorted(words.starts, piece_ends), [0])
        piece_ids = offsets_to_row_indices(piece_offsets)
        occurrences = {
            "piece": piece_ids.astype(np.int32),
            "position": (np.arange(len(piece_ids)) - piece_offsets[piece_ids]).astype(
                np.int32
            ),
            "lang": batch["lang"].take(offsets_to_row_indices(words.offsets)),
            "word": words.strings(),
        }
        word_counts = pa.table({"lang": batch["lang"], "n": np.diff(words.offsets)})
        totals = (
            word_counts.group_by("lang", use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
        )
        yield pa.record_batch(
            {
                "occurrences": _serialize_occurrences(pa.table(occurrences)),
                "totals": [totals.to_pylist()],
            }
        )


def _count_blocks(
    key: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["occurrences"]):
            counts = (
                _load_candidates(serialized)
                .group_by(key, use_threads=False)
                .aggregate([([], "count_all")])
            )
            counts = counts.rename_columns({"count_all": "count"})
            yield from counts.append_column(
                "block", pa.repeat(block_id, len(counts))
            ).to_batches()


def _filter_frequent(key: list[str], block: pa.Table, frequent: pa.Table) -> pa.Table:
    candidates = _load_candidates(block["occurrences"][0])
    indexed = candidates.select(key).append_column("row", [np.arange(len(candidates))])
    matches = indexed.join(
        frequent.drop_columns("block"), key, join_type="inner", use_threads=False
    )
    # Scatter the item IDs back by row index to preserve the order without sorting.
    item_ids = np.full(len(candidates), -1)
    item_ids[matches["row"].to_numpy()] = matches["item"].to_numpy()
    filtered = (
        candidates.select(["piece", "position"])
        .append_column("item", [item_ids])
        .filter(item_ids >= 0)
    )
    return pa.table(
        {"block": block["block"], "occurrences": _serialize_occurrences(filtered)}
    )


def _drop_subsumed(levels: Sequence[DataFrame], percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer one. ``firsts`` and ``rests`` hold each split's prefix and suffix counts."""
    empty_counts = array().cast("array<long>")
    phrases = levels[0].select(
        "item",
        "lang",
        col("word").alias("phrase"),
        "count",
        empty_counts.alias("firsts"),
        empty_counts.alias("rests"),
    )
    candidates = []
    for length, level in enumerate(levels[1:], 2):
        for side in ("head", "tail"):
            lookup = phrases.select(
                col("item").alias(side), struct("*").alias(f"its_{side}")
            )
            lookup = measured(
                lookup,
                octet_length(concat(f"its_{side}.lang", f"its_{side}.phrase"))
                + 32 * length,
            )
            level = join_lookup(level, lookup, side, spread_by=["item"])
        phrases = level.selectExpr(
            "item",
            "its_head.lang",
            "concat(its_head.phrase, ' ', substring_index(its_tail.phrase, ' ', -1)) AS phrase",
            "count",
            "array_append(its_head.firsts, its_head.count) AS firsts",
            "array_prepend(its_tail.rests, its_tail.count) AS rests",
        )
        if length == len(levels):
            candidates.append(phrases)
        else:
            phrases = written(phrases)
            # Checking the next level is enough: no longer phrase can outnumber the most frequent one-word extension.
            extensions = levels[length].select(
                explode(array("head", "tail")).alias("item"), "count"
            )
            joined_df = phrases.join(
                extensions.groupBy("item").agg(F.max("count").alias("around")),
                "item",
                "left",
            )
            candidates.append(
                joined_df.filter(
                    f"around IS NULL OR 100 * around < {percent} * count"
                ).drop("around")
            )
    return reduce(DataFrame.unionByName, candidates)


def _min_split_score() -> Column:
    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(15,0)")

    def score_split(left_count: Column, index: Column) -> Column:
        right_count = get("rests", index)
        count = to_decimal(col("count"))
        score = call_function(
            "div",
            count * count * SCORE_SCALE,
            to_decimal(left_count) * to_decimal(right_count),
        )
        return struct(
            score.alias("score"),
            index.alias("place"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return array_min(transform("firsts", score_split))
