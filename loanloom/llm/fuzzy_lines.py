"""Remove exact and near-duplicate lines across a corpus, using only DataFrame functions.

1. Identical lines collapse into one node, with four SimHashes and a sample of its character n-grams.
2. Nodes are bucketed by the pigeonhole blocks of each SimHash and, since heavy edits change every block, by pairs of
   n-grams. Nodes that share a bucket and are close in combined Hamming distance become candidate pairs.
3. Each bucket's members are compared with one pivot, which connects a group of any size in linear time. Large buckets
   are split on additional blocks to get more pivots.
4. All pairs in a bucket that are still unconnected are compared, regardless of bucket size. Large buckets are split
   into cells, and a line is compared with a whole cell at once, so texts are shuffled per cell and only edges become
   rows. The comparisons remain quadratic in a large bucket of dissimilar lines, and are distributed across tasks.

Text is reloaded only for candidates, and every edge is verified by edit distance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm.components import (
    connected_components,
    filter_cross_component_pairs,
    with_component,
)
from loanloom.llm.edit_similarity import is_alike, with_verdict
from loanloom.llm.line_prints import (
    SHORT_LINE_LENGTH,
    DIGEST_COLUMNS,
    MAX_NGRAMS,
    SIMHASH_COLUMNS,
    compute_line_digests,
    fingerprints,
    explode_lines,
    normalize_line,
)
from loanloom.llm.staging import (
    PROMPT_CLEANUP,
    MeasuredFrame,
    join_lookup,
    measured,
    deduplicate_by_id,
    scratch_tables,
    spread,
)
from loanloom.operators.skew import split_by_bloom_filter
from loanloom.runtime import concurrently, get_parallelism, settings_supplied, written

MAX_KEY_BLOCKS = 6
SIMHASHES_PER_PASS = 2
# Keys and pairs are shuffled in passes, each of which releases its shuffle files before the next starts.
KEYS_PER_PRINT_AND_PASS = 20
PAIRS_PER_PASS = 1_000_000
# Larger buckets are split into cells. These sizes affect where nodes are compared, never whether they are.
SMALL_BUCKET = 8
NODES_PER_CELL = 256
CHARACTERS_PER_CELL = 1 << 19
MEETINGS_PER_TASK = 20_000_000
# Unrelated lines differ in about 128 of their 256 bits, and lines with a fifth of their words replaced in about 56.
# Scattered typos change whole words, so long lines that share n-grams get a looser threshold.
NEAR_BITS, FAR_BITS = 88, 104
PAIRS_PER_TASK = 20_000
PAIRS_PER_TILE = 2_000
PLACE_BYTES = 24
# Nearly all bucket keys are unique, so lookups in the first-level aggregation hash map would almost always miss.
RARE_KEYS = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}

# The low bits of a bucket key encode its origin: the index of a SimHash, or the n-grams.
_ORIGIN_BITS = 3
_FROM_GRAMS = len(SIMHASH_COLUMNS)
_ORIGIN = f"(bucket & {(1 << _ORIGIN_BITS) - 1})"
_TRAITS = ["node", "length", *SIMHASH_COLUMNS]
_PLACE = ["doc_id", "line_no"]
_TILE = ["cell", "side"]


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Thresholds for near-duplicate lines. Lines match if their edit similarity (one minus the edit distance divided
    by the greater length) is at least ``percent``. Case, whitespace, and periods and commas after words are ignored;
    digits and symbols are not.

    A pair is guaranteed to be compared if its 64-bit SimHashes differ in at most ``max_bits`` on average. Beyond that
    the search is probabilistic: it rarely misses replaced, inserted or deleted words, but often misses a long line
    with a typo in most of its words.
    """

    max_bits: int = 3
    percent: int = 80

    def key_masks(self, num_lines: int) -> list[int]:
        """Return bit masks such that any two close SimHashes are equal under at least one of them.

        The bits are assigned round-robin to ``max_bits + k`` blocks, so at least ``k`` blocks match. Any ``k`` finds
        all close pairs; it grows with the number of lines to keep accidental collisions rare.
        """
        valid_block_counts = (
            k
            for k in range(1, MAX_KEY_BLOCKS)
            if 64 * k / (self.max_bits + k) >= math.log2(4 * num_lines + 1)
        )
        blocks_per_key = next(valid_block_counts, MAX_KEY_BLOCKS)
        num_blocks = self.max_bits + blocks_per_key
        blocks = [
            sum(1 << bit for bit in range(offset, 64, num_blocks))
            for offset in range(num_blocks)
        ]
        return [
            _to_signed_int64(sum(key_blocks))
            for key_blocks in combinations(blocks, blocks_per_key)
        ]

    def split_masks(self) -> list[int]:
        """Return masks for contiguous blocks that cut across the key blocks. Close SimHashes also match on one."""
        return [
            _to_signed_int64(sum(1 << bit for bit in block))
            for block in batched(range(64), 64 // (self.max_bits + 1))
        ]


def _to_signed_int64(bits: int) -> int:
    return (bits ^ 1 << 63) - (1 << 63)


def dedup_lines(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_removed``.

    In each connected component of similar lines, only the first by ``doc_id`` and position is kept. Lines are split on
    line feeds. Lines without a letter or digit are always kept, as are all lines of a row with a null ID. Null text
    stays null and has zero lines. Rows that share an ID count as one document. Other columns are ignored, and empty
    input returns no rows. A very long line is compared in full by a single task.
    """
    cleaned = _remove_duplicate_lines(documents.select("doc_id", "text"), config)
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines like :func:`dedup_lines`, but keep all columns and drop documents that become blank."""
    retained = _remove_duplicate_lines(documents, config).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    documents: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents, "doc_id", "text")
    with settings_supplied(spark, PROMPT_CLEANUP | RARE_KEYS), scratch_tables(
        spark
    ) as store:
        duplicates = written(
            _DuplicateLineSearch(
                documents.select("doc_id", "text"), config, store
            ).repeats()
        )
    duplicates_by_doc = duplicates.groupBy("place.doc_id").agg(
        collect_list("place.line_no").alias("gone")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    joined = rows.join(duplicates_by_doc, "doc_id", "left")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return concat_ws("\n", transform(kept_indices, lambda index: get(lines, index)))

    # Pass the array as a lambda argument so the text is split once. A column could be inlined and re-split per line.
    split_lines = split("row.text", "\n")
    deduplicated_text = transform(array(split_lines), join_kept_lines)[0]
    return joined.select(
        "doc_id",
        "row",
        when(col("gone").isNull(), col("row.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size(split_lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("gone"), lit(0)).cast("long").alias("n_removed"),
    )


class _DuplicateLineSearch:
    """A single search for duplicate lines. ``store`` materializes a DataFrame for the duration of the search."""

    def __init__(
        self,
        documents: DataFrame,
        config: LineSimilarityConfig,
        store: Callable[[DataFrame], DataFrame],
    ):
        self.documents = documents
        self.likeness = config
        self.store = store
        # The two comparison expressions take seconds to build, so build them while the cluster computes fingerprints.
        self.prints, self.verdict, self.reached = self._side_by_side(
            partial(
                store,
                fingerprints(compute_line_digests(spread(documents)), config.percent),
            ),
            partial(is_alike, col("one"), col("another"), config.percent),
            partial(_matching_components, config.percent),
        )
        self.forms = self.prints.filter("print % 2 = 0")

    def repeats(self) -> DataFrame:
        """Return the ``place`` of every line except the first in its duplicate group."""
        components, exact_duplicates = self._side_by_side(
            partial(self._components, *self._first_meetings()), self._copies
        )
        if components is None:
            return exact_duplicates

        roots = components.frame.selectExpr("component AS node", "component").distinct()
        clustered = join_lookup(
            self.forms.select("node", "place"),
            measured(components.frame.union(roots)),
            "node",
        )
        first_occurrences = measured(
            clustered.groupBy("component").agg(F.min("place").alias("first")),
            lit(PLACE_BYTES),
        )
        near_duplicates = join_lookup(
            clustered, first_occurrences, "component", spread_by=["node"]
        ).filter("place != first")
        return exact_duplicates.union(near_duplicates.select("place"))

    def _side_by_side(self, *steps: Callable) -> list:
        return concurrently(self.documents.sparkSession, steps)

    def _copies(self) -> DataFrame:
        """Return the ``place`` of each exact duplicate. Join on its fields, which sort much faster than the struct."""
        duplicates = (
            explode_lines(self.documents)
            .select("place.*")
            .join(self.forms.select("place.*"), _PLACE, "anti")
        )
        return self.store(duplicates.select(struct(*_PLACE).alias("place")))

    def _first_meetings(self) -> tuple[DataFrame, MeasuredFrame]:
        """Return the members of buckets larger than two, and the candidates from two-member buckets and pivots."""
        masks = self.likeness.key_masks(self.prints.count())
        passes = [
            _bucket_by_simhash_blocks(self.prints, names, masks)
            for names in batched(SIMHASH_COLUMNS, SIMHASHES_PER_PASS)
        ]
        collisions = [
            self._shared_buckets(bucketed, SIMHASHES_PER_PASS * len(masks))
            for bucketed in passes
        ]
        collisions.append(
            self._shared_buckets(_bucket_by_ngrams(self.prints), MAX_NGRAMS)
        )
        pair_buckets, members = (
            reduce(DataFrame.union, parts) for parts in zip(*collisions)
        )

        features = self.prints.select("print", *_TRAITS)
        direct_pairs = pair_buckets.join(features, "print").join(
            _prefix_partner_columns(features), "its_print"
        )
        sub_buckets = _split_large_buckets(members, self.likeness.split_masks())
        return members, self._pairs(
            direct_pairs, _with_pivots(members.union(sub_buckets))
        )

    def _components(
        self, members: DataFrame, pairs: MeasuredFrame
    ) -> MeasuredFrame | None:
        components = (
            self._linked(pairs, self._texts(_edge_endpoints(pairs)), None)
            if pairs.rows
            else None
        )
        return self._completed(
            with_component(members.drop("digest"), components), components, pairs.frame
        )

    def _completed(
        self,
        members: DataFrame,
        components: MeasuredFrame | None,
        resolved_pairs: DataFrame,
    ) -> MeasuredFrame | None:
        """Extend the components with all edges between members of a bucket that are not yet connected.

        ``resolved_pairs`` are either already connected or known to be dissimilar.
        """
        small_bucket_pairs = (
            _filter_candidate_pairs(
                _self_join_small_buckets(members), self.likeness.percent
            )
            .select("node", "other")
            .distinct()
        )
        store_unchecked_pairs = partial(
            measured,
            small_bucket_pairs.join(resolved_pairs, ["node", "other"], "anti"),
            store=self.store,
        )
        pairs, probes = self._side_by_side(
            store_unchecked_pairs, partial(self._within_crowded_buckets, members)
        )
        targets = measured(
            with_component(_probed_nodes(probes), components), store=self.store
        )
        if not pairs.rows and not targets.rows:
            return components
        texts = self._texts(_edge_endpoints(pairs), probes, targets.frame)
        steps = [partial(self._confirmed, pairs, texts)] if pairs.rows else []
        if targets.rows:
            steps.append(
                partial(self._confirmed_in_cells, probes, targets.frame, texts)
            )
        return connected_components(
            reduce(DataFrame.union, self._side_by_side(*steps)), components
        )

    def _shared_buckets(
        self, bucketed: DataFrame, keys_per_fingerprint: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the fingerprint pairs of two-member buckets (most chance collisions) and larger buckets' members."""
        endpoints = F.max("print").alias("print"), F.min("print").alias("its_print")
        parts = _split_by_key(
            bucketed,
            "bucket",
            math.ceil(keys_per_fingerprint / KEYS_PER_PRINT_AND_PASS),
        )
        bucket_sizes = (
            part.groupBy("bucket").agg(F.count("*").alias("size"), *endpoints)
            for part in parts
        )
        shared_buckets = reduce(
            DataFrame.union,
            (self.store(sizes.filter("size > 1")) for sizes in bucket_sizes),
        )
        larger_buckets = measured(
            shared_buckets.filter("size > 2").select("bucket", "size"), store=self.store
        )
        members = join_lookup(
            bucketed.drop("print"), larger_buckets, "bucket", spread_by=["node"]
        )
        return shared_buckets.filter("size = 2"), self.store(
            members.select("bucket", "size", "digest", *_TRAITS)
        )

    def _within_crowded_buckets(self, members: DataFrame) -> DataFrame:
        """Return the unconnected candidates in large buckets, as a ``node`` with its ``others`` in one ``cell``.

        Each bucket is split into cells, and every node outside its largest component probes all of them. A cell's
        probes are salted across as many ``sides`` as their pair count requires, so each ``cell`` and ``side`` form a
        tile of bounded work. A common substring puts two nodes in many buckets; the pair is emitted only for the first.
        """
        large_bucket_members = members.filter(col("size") > SMALL_BUCKET)
        component_sizes = large_bucket_members.groupBy("bucket", "component").agg(
            F.count("*").alias("nodes"), F.sum("length").alias("length")
        )
        num_cells = ceil(
            greatest(
                F.sum("nodes") / NODES_PER_CELL, F.sum("length") / CHARACTERS_PER_CELL
            )
        )
        buckets = component_sizes.groupBy("bucket").agg(
            max_by("component", "nodes").alias("largest"),
            num_cells.alias("cells"),
            F.count("*").alias("n"),
        )
        unresolved = join_lookup(
            large_bucket_members,
            measured(buckets.filter("n > 1").drop("n")),
            "bucket",
            spread_by=["node"],
        )
        # N-gram buckets come first, since they have the loosest threshold. A node's two fingerprints rank separately.
        bucket_order = Window.partitionBy(*_TRAITS).orderBy(
            expr(_ORIGIN) != _FROM_GRAMS, desc("size"), "bucket"
        )
        earlier_buckets = collect_list("bucket").over(
            bucket_order.rowsBetween(Window.unboundedPreceding, -1)
        )
        unresolved = self.store(
            unresolved.withColumn("earlier", earlier_buckets)
        ).withColumns(
            {
                "side": pmod(xxhash64("node"), "cells"),
                "traits": struct("component", "earlier", *_TRAITS),
            }
        )
        probe_nodes = unresolved.filter("component != largest")
        num_comparisons = probe_nodes.agg(F.sum("size")).first()[0] or 0
        num_partitions = max(
            get_parallelism(members.sparkSession), num_comparisons // MEETINGS_PER_TASK
        )
        targets = unresolved.withColumn("cell", xxhash64("bucket", "side")).repartition(
            num_partitions, "cell"
        )
        targets = targets.groupBy("cell").agg(collect_list("traits").alias("hosts"))
        probes = probe_nodes.withColumn("cell", _explode_range("cells")).withColumn(
            "cell", xxhash64("bucket", "cell")
        )
        joined = probes.repartition(num_partitions, "cell").join(
            targets.hint("merge"), "cell"
        )

        def is_candidate(target: Column) -> Column:
            is_cross_component = (target["component"] > col("traits.component")) | (
                target["component"] == col("largest")
            )
            shares_earlier_bucket = arrays_overlap("traits.earlier", target["earlier"])
            return (
                is_cross_component
                & _passes_prefilter(col("traits"), target, self.likeness.percent)
                & ~shares_earlier_bucket
            )

        candidate_nodes = F.filter("hosts", is_candidate)["node"].alias("others")
        pairs_per_cell = F.sum(size("others")).over(Window.partitionBy("cell"))
        num_salts = greatest("cells", ceil(pairs_per_cell / PAIRS_PER_TILE)).alias(
            "sides"
        )
        candidates = self.store(
            joined.select("cell", "cells", "node", candidate_nodes).select(
                "cell", num_salts, "node", "others"
            )
        )
        return candidates.filter(size("others") > 0).withColumn(
            "side", pmod(xxhash64("node"), "sides")
        )

    def _confirmed_in_cells(
        self, probes: DataFrame, targets: DataFrame, texts: MeasuredFrame
    ) -> DataFrame:
        """Return edges from each probe to the components of its similar ``others``. One match per component suffices."""
        num_pairs = probes.agg(F.sum(size("others"))).first()[0]
        num_partitions = max(
            get_parallelism(probes.sparkSession), num_pairs // PAIRS_PER_TASK
        )
        cells = join_lookup(targets, texts, "node").groupBy("cell", "sides")
        cells = cells.agg(
            collect_list(struct("node", "component", "one")).alias("hosts")
        )
        tiles = cells.select(
            "cell", _explode_range("sides").alias("side"), "hosts"
        ).repartition(num_partitions, *_TILE)
        joined = (
            join_lookup(probes, texts, "node")
            .repartition(num_partitions, *_TILE)
            .join(tiles.hint("merge"), _TILE)
        )
        return self.store(joined.select("node", explode(self.reached).alias("other")))

    def _pairs(self, *collisions: DataFrame) -> MeasuredFrame:
        candidates = reduce(
            DataFrame.union,
            (_filter_candidate_pairs(df, self.likeness.percent) for df in collisions),
        )
        return measured(candidates.distinct(), store=self.store)

    def _linked(
        self,
        pairs: MeasuredFrame,
        texts: MeasuredFrame,
        components: MeasuredFrame | None,
    ) -> MeasuredFrame | None:
        """Extend the components with similar pairs. Verifying nearest neighbors first prunes most other pairs."""
        nearest = measured(
            pairs.frame.groupBy("node").agg(min_by("other", "distance").alias("other"))
        )
        components = connected_components(self._confirmed(nearest, texts), components)
        unchecked = pairs.frame.join(nearest.frame, ["node", "other"], "anti")
        remaining = measured(
            filter_cross_component_pairs(unchecked, components).select("node", "other")
        )
        return (
            connected_components(self._confirmed(remaining, texts), components)
            if remaining.rows
            else components
        )

    def _texts(self, *node_dfs: DataFrame) -> MeasuredFrame:
        nodes = reduce(
            DataFrame.union, (df.select("node") for df in node_dfs)
        ).distinct()
        positions = join_lookup(
            self.forms.select("node", "place"), measured(nodes), "node"
        )
        positions = measured(
            positions.selectExpr("xxhash64(place) AS key", "place AS wanted", "node"),
            lit(PLACE_BYTES),
        )
        candidate_docs, _ = split_by_bloom_filter(
            self.documents, positions.frame.select("wanted.doc_id"), "doc_id"
        )
        lines = join_lookup(
            explode_lines(candidate_docs).withColumn("key", xxhash64("place")),
            positions,
            "key",
        ).filter("place = wanted")
        texts = lines.select("node", normalize_line(col("line")).alias("one"))
        return measured(texts, octet_length("one"), self.store)

    def _confirmed(self, pairs: MeasuredFrame, texts: MeasuredFrame) -> DataFrame:
        other_texts = MeasuredFrame(
            texts.frame.toDF("other", "another"), texts.rows, texts.size
        )
        # Every pass shuffles the texts, so size each pass to hold at least as many pairs as there are texts.
        num_passes = math.ceil(pairs.rows / max(PAIRS_PER_PASS, texts.rows))
        # Comparing costs far more than reading, so size partitions by pair count for when the texts are broadcast.
        num_partitions = max(
            self.documents.sparkSession.sparkContext.defaultParallelism,
            pairs.rows // num_passes // PAIRS_PER_TASK,
        )

        def filter_similar_pairs(part: DataFrame) -> DataFrame:
            repartitioned = part.repartition(num_partitions, "node", "other")
            text_pairs = join_lookup(
                join_lookup(repartitioned, texts, "node"),
                other_texts,
                "other",
                spread_by=["node"],
            )
            return measured(
                with_verdict(text_pairs, self.verdict), store=self.store
            ).frame.filter("is_alike")

        parts = _split_by_key(pairs.frame, struct("node", "other"), num_passes)
        return reduce(DataFrame.union, map(filter_similar_pairs, parts)).select(
            "node", "other"
        )


def _split_by_key(df: DataFrame, key: Column | str, count: int) -> list[DataFrame]:
    """Hash-partition the rows into ``count`` DataFrames of roughly equal size, keeping equal keys together."""
    return (
        [df.filter(pmod(xxhash64(key), count) == index) for index in range(count)]
        if count > 1
        else [df]
    )


def _bucket_key(origin: Column, *keys: Column | str) -> Column:
    return shiftleft(xxhash64(*keys), _ORIGIN_BITS).bitwiseOR(origin).alias("bucket")


def _bucket_by_simhash_blocks(
    fingerprint_df: DataFrame, names: tuple[str, ...], masks: list[int]
) -> DataFrame:
    hashes = fingerprint_df.select(
        "*", posexplode(array(*names)).alias("number", "bits")
    )
    masked = hashes.withColumn("mask", explode(lit(masks)))
    bucket = _bucket_key(
        col("number") + SIMHASH_COLUMNS.index(names[0]), expr("bits & mask"), "mask"
    )
    return masked.select(bucket, "print", "digest", *_TRAITS)


def _bucket_by_ngrams(fingerprint_df: DataFrame) -> DataFrame:
    """Bucket by n-gram pairs: each with the next in hash order, and also with later ones if the line has few."""
    with_counts = fingerprint_df.withColumn("n", size("grams")).filter("n > 1")
    exploded = with_counts.withColumn(
        "turn",
        expr(f"explode(sequence(0, least({MAX_NGRAMS}, int(n * (n - 1) div 2)) - 1))"),
    )
    ngram_pair = expr("grams[turn % n]"), expr("grams[int(turn + 1 + turn div n) % n]")
    return exploded.select(
        _bucket_key(lit(_FROM_GRAMS), least(*ngram_pair), greatest(*ngram_pair)),
        "print",
        "digest",
        *_TRAITS,
    )


def _edge_endpoints(pairs: MeasuredFrame) -> DataFrame:
    return pairs.frame.select(explode(array("node", "other")).alias("node"))


def _explode_range(count: str) -> Column:
    return expr(f"explode(sequence(0L, {count} - 1))")


def _probed_nodes(probes: DataFrame) -> DataFrame:
    """Return each cell's nodes that are a candidate for some probe. Aggregate by tile first to keep arrays small."""
    candidate_nodes = array_distinct(flatten(collect_list("others"))).alias("others")
    cells = (
        probes.groupBy(*_TILE, "sides")
        .agg(candidate_nodes)
        .groupBy("cell", "sides")
        .agg(candidate_nodes)
    )
    return cells.select("cell", "sides", explode("others").alias("node"))


def _matching_components(percent: int) -> Column:
    """Return the components of the ``hosts`` that are in a probe's ``others`` and similar to its text ``one``."""

    def add_if_similar(matched: Column, target: Column) -> Column:
        is_new = ~array_contains(matched, target["component"])
        is_new_match = is_new & is_alike(
            col("one"), target["one"], percent, likely=False
        )
        return when(
            is_new_match, concat(matched, array(target["component"]))
        ).otherwise(matched)

    candidates = F.filter(
        "hosts", lambda target: array_contains("others", target["node"])
    )
    return aggregate(candidates, array().cast("array<long>"), add_if_similar)


def _prefix_partner_columns(df: DataFrame, key: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == key else f"its_{name}" for name in df.columns))


def _split_large_buckets(members: DataFrame, masks: list[int]) -> DataFrame:
    """Assign the members of large SimHash buckets to sub-buckets, so each group within one can get its own pivot.

    The same nodes tend to fill most buckets of a SimHash, so each node is reassigned only from its largest one.
    """
    large_bucket_members = members.filter(
        f"size > {SMALL_BUCKET} AND {_ORIGIN} != {_FROM_GRAMS}"
    )
    by_size = Window.partitionBy("node", expr(_ORIGIN)).orderBy(desc("size"), "bucket")
    large_bucket_members = (
        large_bucket_members.withColumn("rank", row_number().over(by_size))
        .filter("rank = 1")
        .drop("rank")
    )
    simhash = get(array(*SIMHASH_COLUMNS), expr(f"int{_ORIGIN}"))
    sub_bucket_keys = (
        _bucket_key(expr(_ORIGIN), "bucket", simhash.bitwiseAND(mask), lit(mask))
        for mask in masks
    )
    return large_bucket_members.withColumn("bucket", explode(array(*sub_bucket_keys)))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Join each member to its bucket's pivot, the member with the lowest digest."""
    pivots = members.groupBy("bucket").agg(
        *(min_by(name, "digest").alias(name) for name in _TRAITS)
    )
    return join_lookup(
        members.drop("digest"),
        measured(_prefix_partner_columns(pivots, "bucket")),
        "bucket",
        spread_by=["node"],
    )


def _self_join_small_buckets(members: DataFrame) -> DataFrame:
    small_bucket_members = members.filter(col("size") <= SMALL_BUCKET).drop("size")
    return small_bucket_members.join(
        _prefix_partner_columns(small_bucket_members, "bucket"), "bucket"
    ).filter("component > its_component")


def _distance(traits: Column, other_traits: Column) -> Column:
    return reduce(
        add,
        (
            bit_count(traits[name].bitwiseXOR(other_traits[name]))
            for name in SIMHASH_COLUMNS
        ),
    )


def _passes_prefilter(traits: Column, other_traits: Column, percent: int) -> Column:
    """Return whether two nodes that share a ``bucket`` are close enough in length and SimHashes to be compared."""
    shorter, longer = (
        func(traits["length"], other_traits["length"]).cast("long")
        for func in (least, greatest)
    )
    max_distance = when(
        (expr(_ORIGIN) == _FROM_GRAMS) & (longer > SHORT_LINE_LENGTH), FAR_BITS
    ).otherwise(NEAR_BITS)
    return (100 * shorter >= percent * longer) & (
        _distance(traits, other_traits) <= max_distance
    )


def _filter_candidate_pairs(collisions: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of colliding nodes that pass the prefilter, with their Hamming ``distance``."""
    sides = [
        struct(*(col(prefix + name).alias(name) for name in _TRAITS))
        for prefix in ("", "its_")
    ]
    candidates = collisions.filter(
        (col("node") != col("its_node")) & _passes_prefilter(*sides, percent)
    )
    ordered_pair = greatest("node", "its_node").alias("node"), least(
        "node", "its_node"
    ).alias("other")
    return candidates.select(*ordered_pair, _distance(*sides).alias("distance"))
