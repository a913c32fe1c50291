"""Near-duplicate detection using SetSketch LSH banding, a maximum-likelihood Jaccard estimate and exact verification.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Bucket nodes by LSH band key. Only nodes that share a bucket remain candidates.
3. Partition the candidates into cells of bounded size, co-locating similar nodes. A node is compared with a cell by
   probing it: the task holds the cell's sets in memory, streams the probes, and emits only edges that merge two groups.
4. Each node first probes its own cell and the first cell of its neighbourhood, which merges large groups in linear
   time. Then each node outside a bucket's largest component probes all cells of that bucket, so no edge is missed.

Candidate pairs are never shuffled, and bucket sizes are not capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanloom.llm import setsketch
from loanloom.llm.arrays import matrix_to_list_array, slice_by_text_bytes
from loanloom.llm.components import connected_components, with_component
from loanloom.llm.staging import (
    MeasuredFrame,
    join_lookup,
    map_batches,
    measured,
    deduplicate_by_id,
    spread,
)
from loanloom.runtime import written

SHINGLES_PER_CELL = 500_000
VISITORS_PER_TASK = 500


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. ``miss_chance`` bounds the probability that LSH banding, or the similarity estimate, misses a pair exactly
    at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    registers: int = 384
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and self._misses(1) <= self.miss_chance
        ):
            raise ValueError(
                "Shingles need a word, and the threshold must be a percentage that the registers can tell."
            )

    def _misses(self, band_width: int) -> float:
        return (1 - (self.percent / 100) ** band_width) ** (
            self.registers // band_width
        )

    @property
    def band_width(self) -> int:
        """The largest band width that satisfies ``miss_chance``, which minimizes false-positive candidates."""
        return max(
            width
            for width in range(1, self.registers + 1)
            if self._misses(width) <= self.miss_chance
        )


def find_near_duplicate_groups(
    documents: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and
    ``kept`` (whether the document is its group's representative).

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields one shingle.
    Matches are verified on the full sets of 64-bit shingle hashes. A text that is null or has no words matches
    nothing. Neither does a row with a null ID, which is kept and has a null component. Rows that share an ID count as
    one document. Other columns are ignored, and empty input returns no rows. Each text is shingled by a single task,
    regardless of its length.
    """
    return _assign_groups(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text"),
        resemblance,
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicate_groups` keeps, deduplicated by ID and with all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return _exclude_documents(
        documents, _assign_groups(documents, resemblance).filter(~col("kept"))
    )


def drop_residual_duplicates(
    documents: DataFrame,
    originals: DataFrame,
    resemblance: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Among documents that were near duplicates before line deduplication, keep only the one with the smallest ID.

    Line deduplication reduces a near duplicate to its modified lines, which no longer match anything. Groups are
    therefore computed on ``originals``, including documents that have since been dropped. A row is always kept if it
    has no original or contains a line that its original lacks. All columns are preserved, and rows that share an ID
    are dropped together.
    """
    originals = deduplicate_by_id(originals.select("doc_id", "text"), "doc_id", "text")
    duplicates = measured(
        _assign_groups(originals, resemblance)
        .filter(~col("kept"))
        .select("doc_id", "component_id")
    ).frame
    group_members = measured(
        duplicates.union(
            duplicates.selectExpr("component_id AS doc_id", "component_id").distinct()
        )
    )

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
        return (
            join_lookup(df.select("doc_id", "text"), group_members, "doc_id")
            .withColumn(output_col, hashes)
            .drop("text")
        )

    joined = hash_lines(documents, "now").join(
        hash_lines(originals, "before"), ["doc_id", "component_id"]
    )
    residuals = measured(
        joined.filter(array_size(array_except("now", "before")) == 0).drop(
            "now", "before"
        )
    ).frame
    min_ids = measured(
        residuals.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    )
    to_drop = join_lookup(
        residuals, min_ids, "component_id", spread_by=["doc_id"]
    ).filter("doc_id != first")
    return _exclude_documents(documents, to_drop)


def _exclude_documents(documents: DataFrame, to_drop: DataFrame) -> DataFrame:
    rows = documents.select("doc_id", struct("*").alias("row"))
    return join_lookup(
        rows, measured(to_drop.select("doc_id")), "doc_id", "anti"
    ).select("row.*")


def _assign_groups(documents: DataFrame, resemblance: NearDuplicateConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = written(
        map_batches(spread(texts), partial(_sketch_batches, resemblance), schema)
    )

    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    digest_groups = (
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("size"))
    )
    duplicate_digests = measured(
        digest_groups.filter(col("size") > 1).drop("size"), payload=length("digest")
    )
    nodes = join_lookup(
        sketches, duplicate_digests, "digest", "left", spread_by=["doc_id"]
    )
    nodes = nodes.withColumn(
        "node", coalesce(when(is_matchable, col("node")), "doc_id")
    )

    members = _bucket_members(
        nodes.filter(is_matchable & (col("node") == col("doc_id")))
    )
    components = (
        _components(members, texts.toDF("node", "text"), resemblance)
        if members.rows
        else None
    )
    grouped = with_component(
        nodes.select("doc_id", "n_shingles", "node"), components, name="component_id"
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def _sketch_batches(
    resemblance: NearDuplicateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        shingles, offsets = setsketch.build_shingle_sets(
            batch["text"], resemblance.shingle_words
        )
        bands = setsketch.compute_band_keys(
            setsketch.compute_sketches(shingles, offsets, resemblance.registers),
            resemblance.band_width,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": setsketch.compute_set_digests(shingles, offsets),
                "bands": matrix_to_list_array(bands),
            }
        )


def _bucket_members(nodes: DataFrame) -> MeasuredFrame:
    """Return the members of each LSH bucket with multiple nodes, with the bucket's smallest node as ``first``."""
    node_buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    shared_buckets = measured(buckets.filter(col("size") > 1).drop("size"))
    return measured(
        join_lookup(node_buckets, shared_buckets, "bucket", spread_by=["node"])
    )


def _components(
    members: MeasuredFrame, texts: DataFrame, resemblance: NearDuplicateConfig
) -> MeasuredFrame | None:
    node_cells = _assign_cells(members.frame, resemblance)
    cell_texts = written(
        join_lookup(texts, node_cells, "node").select("node", "cell", "text")
    )

    local_probes = node_cells.frame.select(
        "node", explode(array_distinct(array("cell", "first_cell"))).alias("cell")
    )
    components = connected_components(
        _find_edges(cell_texts, local_probes, resemblance)
    )

    assignments = with_component(
        join_lookup(members.frame, node_cells, "node").select("bucket", "node", "cell"),
        components,
    )
    cross_probes = _plan_cross_cell_probes(assignments)
    return (
        connected_components(
            _find_edges(cell_texts, cross_probes.frame, resemblance), components
        )
        if cross_probes.rows
        else components
    )


def _assign_cells(
    members: DataFrame, resemblance: NearDuplicateConfig
) -> MeasuredFrame:
    """Assign each node to a cell.

    A node's ``hub`` is the smallest node in any of its buckets. Nodes with the same hub form a neighbourhood, which
    is hash-partitioned into cells.
    """
    weight = F.max("n_shingles") + resemblance.registers
    node_hubs = members.groupBy("node").agg(
        F.min("first").alias("hub"), weight.alias("weight")
    )
    cell_counts = node_hubs.groupBy("hub").agg(
        ceil(F.sum("weight") / SHINGLES_PER_CELL).alias("cells")
    )
    with_counts = join_lookup(
        node_hubs,
        measured(cell_counts.filter(col("cells") > 1)),
        "hub",
        "left",
        spread_by=["node"],
    )
    cell_index = pmod(xxhash64("node"), coalesce("cells", lit(1)))
    first_cell = xxhash64("hub", lit(0).cast("long"))
    return measured(
        with_counts.select(
            "node",
            xxhash64("hub", cell_index).alias("cell"),
            first_cell.alias("first_cell"),
        )
    )


def _plan_cross_cell_probes(places: DataFrame) -> MeasuredFrame:
    """Pair each node outside a bucket's largest component with every other cell of that bucket."""
    component_sizes = places.groupBy("bucket", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    buckets = component_sizes.groupBy("bucket").agg(
        largest_component, count("*").alias("parts")
    )
    split_buckets = measured(buckets.filter(col("parts") > 1).drop("parts"))
    split_members = join_lookup(places, split_buckets, "bucket", spread_by=["node"])
    cells = measured(split_members.select("bucket", "cell").distinct())
    probe_nodes = split_members.filter(col("component") != col("largest")).selectExpr(
        "bucket", "node", "cell AS home"
    )
    probes = join_lookup(probe_nodes, cells, "bucket", spread_by=["node"]).filter(
        col("cell") != col("home")
    )
    return measured(probes.select("node", "cell").distinct())


def _find_edges(
    cell_texts: DataFrame, probes: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Run the probes against their cells and return the verified edges.

    To limit skew, a cell with many probes is replicated and its probes are salted across the replicas by ``shift``.
    """
    salt_counts = measured(
        probes.groupBy("cell").agg(ceil(count("*") / VISITORS_PER_TASK).alias("shifts"))
    )
    all_salts = explode(sequence(lit(0), col("shifts") - 1)).alias("shift")
    probe_salt = pmod(xxhash64("cell", "node"), col("shifts")).alias("shift")
    build_side = join_lookup(cell_texts, salt_counts, "cell").select(
        "cell", all_salts, lit(False).alias("visiting"), "node", "text"
    )
    probe_side = (
        join_lookup(probes, salt_counts, "cell", spread_by=["node"])
        .join(cell_texts.drop("cell"), "node")
        .select("cell", probe_salt, lit(True).alias("visiting"), "node", "text")
    )
    partitioned = (
        build_side.union(probe_side)
        .repartition("cell", "shift")
        .sortWithinPartitions("cell", "shift", "visiting", "node")
    )
    return measured(
        map_batches(
            partitioned,
            partial(_find_edge_batches, resemblance),
            "node long, other long",
        )
    ).frame


class _SketchedNode(NamedTuple):
    meeting: tuple[int, int]
    visiting: bool
    node: int
    shingles: np.ndarray
    registers: np.ndarray
    bands: np.ndarray


def _find_edge_batches(
    resemblance: NearDuplicateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_sketched_nodes() -> Iterator[_SketchedNode]:
        for batch in slice_by_text_bytes(batches):
            shingles, offsets = setsketch.build_shingle_sets(
                batch["text"], resemblance.shingle_words
            )
            registers = setsketch.compute_sketches(
                shingles, offsets, resemblance.registers
            )
            bands = setsketch.compute_band_keys(registers, resemblance.band_width)
            cells, salts, probe_flags, nodes = (
                batch[name].to_pylist()
                for name in ("cell", "shift", "visiting", "node")
            )
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield from map(
                _SketchedNode,
                zip(cells, salts),
                probe_flags,
                nodes,
                shingle_sets,
                registers,
                bands,
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        cell = None
        for (salted_key, is_probe), rows in groupby(
            iter_sketched_nodes(), lambda row: (row.meeting, row.visiting)
        ):
            if not is_probe:
                cell = _Cell(list(rows), resemblance)
            elif cell and cell.hosts[0].meeting == salted_key:
                yield from (
                    (probe.node, match)
                    for probe in rows
                    for match in cell.receive(probe)
                )

    for edges in batched(iter_edges(), 10_000):
        yield pa.record_batch(list(np.array(edges).T), names=["node", "other"])


class _Cell:
    """An in-memory index of one cell's nodes, which tracks the groups that earlier probes have merged them into."""

    def __init__(self, nodes: list[_SketchedNode], resemblance: NearDuplicateConfig):
        self.hosts, self.resemblance = nodes, resemblance
        self.seat_of = {member.node: index for index, member in enumerate(nodes)}
        self.sizes = np.array([len(member.shingles) for member in nodes])
        self.registers = np.array([member.registers for member in nodes])
        self.bands = np.array([member.bands for member in nodes])
        self.groups = np.arange(len(nodes))

    def receive(self, probe: _SketchedNode) -> Iterator[int]:
        """Yield one verified match from each matching group that the probe is not yet in, and merge those groups."""
        probe_index = self.seat_of.get(probe.node)
        group = -1 if probe_index is None else self.groups[probe_index]
        candidates = self._plausible(probe, probe_index)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if self._resembles(probe.shingles, self.hosts[candidate].shingles):
                yield self.hosts[candidate].node
                self.groups[self.groups == group] = self.groups[candidate]
                group = self.groups[candidate]
                candidates = candidates[self.groups[candidates] != group]

    def _plausible(self, probe: _SketchedNode, probe_index: int | None) -> np.ndarray:
        """Return the indices of nodes that share a band and pass the size and likelihood filters, most similar first.

        A node probing its own cell is compared only with earlier nodes.
        """
        size = len(probe.shingles)
        percent = self.resemblance.percent
        candidates = np.flatnonzero(
            (self.bands[:probe_index] == probe.bands).any(axis=1)
        )
        candidates = candidates[
            100 * np.minimum(self.sizes[candidates], size)
            >= percent * np.maximum(self.sizes[candidates], size)
        ]
        if not len(candidates):
            return candidates
        estimate, log_likelihood_ratio = setsketch.estimate_jaccard(
            probe.registers,
            size,
            self.registers[candidates],
            self.sizes[candidates],
            percent / 100,
        )
        order = np.argsort(-estimate)
        return candidates[order][
            log_likelihood_ratio[order] <= -np.log(self.resemblance.miss_chance)
        ]

    def _resembles(self, one: np.ndarray, other: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            other.take(other.searchsorted(one), mode="clip") == one
        )
        return 100 * intersection_size >= self.resemblance.percent * (
            len(one) + len(other) - intersection_size
        )
