"""Measure how each source's term distribution diverges from the other sources and from its language as a whole.

Uses the stripes pattern: a stripe is one row per language and term, holding its document frequency and per-source
counts. Tasks combine whole documents into stripes map-side and spill them when they grow too large, so the shuffle
scales with a task's vocabulary rather than its token count. Each merged stripe's contribution to every divergence can
then be computed independently of the other stripes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loanloom.llm.arrays import (
    find_words,
    counts_to_offsets,
    offsets_to_row_indices,
    slice_by_text_bytes,
)
from loanloom.llm.staging import join_lookup, map_batches, measured, spread
from loanloom.runtime import written

# Probabilities are fixed-point integers, in billionths.
SCALE_DIGITS = 9
# Lookup table of the bytes allowed in a term: ASCII letters and all non-ASCII bytes.
TERM_BYTES = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))

SLICE_BYTES = 4 << 20
SPILL_BYTES = 48 << 20
# A cell compares two tiles of sources over one shard of terms. These target sizes bound its memory usage.
SOURCES_PER_TILE = 128
ENTRIES_PER_CELL = 500_000
TERMS_PER_BLOCK = 4096

_KEY = ["lang", "term"]
_CELL = ["lang", "shard", "low", "high"]
_STRIPES = "lang string, term string, frequency long, sources array<string>, counts array<long>"
_SHARES = "lang string, source string, part string, item string, value long"


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents. ``smoothing`` is
    added to each count.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing, self.top_terms) < 1:
            raise ValueError("All settings of an audit must be positive.")


def compute_source_divergence(
    documents: DataFrame, audit: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return two ranked lists of ``item`` and ``value`` per ``lang`` and ``source``, distinguished by ``part``.

    ``pair`` rows list every other source in the language, with the L1 distance between the two smoothed distributions
    over the vocabulary. ``term`` rows list the top terms that are overrepresented in the source relative to its
    language, with the excess probability. Probabilities are truncated to integer billionths and incremented by one,
    and all arithmetic is exact. ``rank`` starts at 1 and follows descending value, with ties broken by the item's
    byte order.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text, language or source is
    treated as empty. A source without terms still gets its ``pair`` rows, which are 0 if the language's vocabulary is
    empty. Duplicate rows count as separate documents, other columns are ignored, and empty input produces no rows.
    A very long text is processed whole, which needs about twenty times its size in memory.
    """
    filled_df = documents.select("doc_id", "text", "lang", "source").fillna(
        "", ["lang", "source"]
    )
    stripes = written(build_term_stripes(filled_df, audit.min_documents))
    cell_stripes, cell_totals = _partition_into_cells(
        stripes, _compute_source_totals(filled_df, stripes)
    )
    cogrouped = cell_stripes.groupBy(*_CELL).cogroup(cell_totals.groupBy(*_CELL))
    divergences = (
        cogrouped.applyInArrow(
            lambda terms, totals: _compute_cell_partials(audit, terms, totals), _SHARES
        )
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    rank = row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(desc("value"), "item")
    )
    return divergences.withColumn("rank", rank).filter(
        (col("part") == "pair") | (col("rank") <= audit.top_terms)
    )


def build_term_stripes(documents: DataFrame, min_documents: int) -> DataFrame:
    """Build one stripe per ``lang`` and ``term`` that occurs in at least ``min_documents`` documents.

    ``frequency`` is the document frequency, and ``counts`` holds the term's count in each of its ``sources``.
    """
    partial_stripes = map_batches(
        spread(documents).drop("doc_id"),
        partial(_combine_document_batches, SPILL_BYTES),
        _STRIPES,
    )
    sorted_stripes = partial_stripes.repartition(*_KEY).sortWithinPartitions(
        "term", "lang"
    )
    return map_batches(
        sorted_stripes, partial(_merge_sorted_stripes, min_documents), _STRIPES
    )


def _combine_document_batches(
    spill_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for documents in slice_by_text_bytes(batches, min(SLICE_BYTES, spill_bytes)):
        buffer.append(_documents_to_entries(documents))
        if sum(entries.nbytes for entries in buffer) > spill_bytes:
            buffer = [_sum_entries(buffer)]
            if buffer[0].nbytes > spill_bytes // 2:
                yield from _entries_to_stripes(buffer.pop()).to_batches(TERMS_PER_BLOCK)
    if buffer:
        yield from _entries_to_stripes(_sum_entries(buffer)).to_batches(TERMS_PER_BLOCK)


def _merge_sorted_stripes(
    min_documents: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive stripes with equal keys. Only a batch's last stripe is carried over, however long its run."""

    def to_frequent_stripes(entries: pa.Table) -> list[pa.RecordBatch]:
        return (
            _entries_to_stripes(entries)
            .filter(pc.field("frequency") >= min_documents)
            .to_batches()
        )

    pending = []
    for stripes in batches:
        entries = _sum_entries([*pending, _stripes_to_entries(stripes)])
        is_last_key = pc.and_(
            *(pc.equal(entries[name], stripes[name][-1]) for name in _KEY)
        )
        pending = [entries.filter(is_last_key)]
        yield from to_frequent_stripes(entries.filter(pc.invert(is_last_key)))
    for entries in pending:
        yield from to_frequent_stripes(entries)


def _documents_to_entries(documents: pa.RecordBatch) -> pa.Table:
    """Return one entry per language, term and source, with its document frequency and occurrence count."""
    words = find_words(pc.ascii_lower(documents["text"]), TERM_BYTES)
    terms = pc.dictionary_encode(words.strings())
    n_docs = len(documents)
    lang_ids, source_ids = (
        pc.dictionary_encode(documents[name]).indices.to_numpy()
        for name in ("lang", "source")
    )
    _, first_rows, doc_groups = np.unique(
        lang_ids.astype(np.int64) * n_docs + source_ids,
        return_index=True,
        return_inverse=True,
    )
    # Renumber documents by (lang, source) group so that a single sort orders occurrences by term, group and document.
    doc_order = np.argsort(doc_groups, kind="stable")
    term_doc_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) * n_docs
        + np.argsort(doc_order)[offsets_to_row_indices(words.offsets)]
    )
    key_starts = np.flatnonzero(np.diff(term_doc_keys, prepend=-1))
    term_ids, doc_ranks = np.divmod(term_doc_keys[key_starts], n_docs)
    group_ids = doc_groups[doc_order][doc_ranks]
    entry_starts = np.flatnonzero(np.diff(term_ids * n_docs + group_ids, prepend=-1))
    return pa.table(
        {
            "lang": documents["lang"].take(first_rows[group_ids[entry_starts]]),
            "term": terms.dictionary.take(term_ids[entry_starts]),
            "source": documents["source"].take(first_rows[group_ids[entry_starts]]),
            "frequency": np.diff(entry_starts, append=len(key_starts)),
            "count": np.diff(key_starts[entry_starts], append=len(term_doc_keys)),
        }
    )


def _stripes_to_entries(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes, reversing :func:`_entries_to_stripes`. A stripe's first entry gets its entire frequency."""
    offsets = counts_to_offsets(pc.list_value_length(stripes["counts"]).to_numpy())
    frequency = np.zeros(offsets[-1], np.int64)
    frequency[offsets[:-1]] = stripes["frequency"]
    keys = {name: stripes[name].take(offsets_to_row_indices(offsets)) for name in _KEY}
    return pa.table(
        {
            **keys,
            "source": stripes["sources"].flatten(),
            "frequency": frequency,
            "count": stripes["counts"].flatten(),
        }
    )


def _sum_entries(entries: list[pa.Table]) -> pa.Table:
    by_source = pa.concat_tables(entries).group_by([*_KEY, "source"], use_threads=False)
    sums = by_source.aggregate([("frequency", "sum"), ("count", "sum")])
    return sums.rename_columns({"frequency_sum": "frequency", "count_sum": "count"})


def _entries_to_stripes(entries: pa.Table) -> pa.Table:
    aggregations = [("frequency", "sum"), ("source", "list"), ("count", "list")]
    stripes = entries.group_by(_KEY, use_threads=False).aggregate(aggregations)
    return stripes.rename_columns(
        {"frequency_sum": "frequency", "source_list": "sources", "count_list": "counts"}
    )


def _compute_source_totals(documents: DataFrame, stripes: DataFrame) -> DataFrame:
    """Count in-vocabulary ``tokens`` and ``entries`` per language and source, including sources without terms."""
    entries = stripes.select("lang", inline(arrays_zip("sources", "counts")), lit(1))
    zero_counts = documents.select(
        "lang", "source", lit(0).alias("tokens"), lit(0).alias("entries")
    )
    sums = [F.sum(name).alias(name) for name in ("tokens", "entries")]
    return written(zero_counts.union(entries).groupBy("lang", "source").agg(*sums))


def _partition_into_cells(
    stripes: DataFrame, source_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition the stripes, and the source totals used to normalize them, into cells.

    A language with few sources has a single tile, so its stripes are neither replicated nor split.
    """
    lang_totals = source_totals.groupBy("lang").agg(
        F.sum("tokens").alias("lang_tokens"),
        ceil(F.count("*") / SOURCES_PER_TILE).alias("tiles"),
        F.sum("entries").alias("entries"),
    )
    n_shards = ceil(
        least(lit(1.0), 2 / col("tiles")) * (col("entries") + 1) / ENTRIES_PER_CELL
    )
    lang_stats = lang_totals.join(
        stripes.groupBy("lang").count(), "lang", "left"
    ).select(
        "lang",
        "lang_tokens",
        coalesce("count", lit(0)).alias("vocabulary"),
        "tiles",
        n_shards.alias("shards"),
    )
    lang_lookup = measured(lang_stats, octet_length("lang"))

    def assign_tile(source: Column) -> Column:
        return pmod(xxhash64(source), col("tiles"))

    def explode_range(start: Column, stop_col: str) -> Column:
        return explode(sequence(start.cast("long"), col(stop_col) - 1))

    def is_in_cell(entry: Column) -> Column:
        return (col("tiles") == 1) | assign_tile(entry["sources"]).isin(
            col("low"), col("high")
        )

    cell_stripes = (
        join_lookup(stripes, lang_lookup, "lang", spread_by=["term"])
        .withColumn(
            "lang_count",
            aggregate(
                "counts", lit(0).cast("long"), lambda total, count: total + count
            ),
        )
        .withColumn("shard", pmod(xxhash64("term"), col("shards")))
        .withColumn("low", explode_range(lit(0), "tiles"))
        .withColumn("high", explode_range(col("low"), "tiles"))
        .withColumn("own", F.filter(arrays_zip("sources", "counts"), is_in_cell))
        .filter(size("own") > 0)
        .select(*_CELL, "term", "lang_count", "own.sources", "own.counts")
    )
    cell_totals = (
        join_lookup(source_totals, lang_lookup, "lang", spread_by=["source"])
        .withColumn("tile", assign_tile(col("source")))
        .withColumn("shard", explode_range(lit(0), "shards"))
        .withColumn("partner", explode_range(lit(0), "tiles"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select(*_CELL, "source", "tile", "tokens", "lang_tokens", "vocabulary")
    )
    return cell_stripes, cell_totals


def probabilities(
    counts: np.ndarray, tokens: np.ndarray | int, vocabulary: int, smoothing: int
) -> np.ndarray:
    """Return smoothed probabilities in billionths, plus one. Long division keeps them exact up to 9e15 tokens."""
    denominator = tokens + smoothing * max(vocabulary, 1)
    remainder = counts + smoothing
    quotient = 0
    for _ in range(SCALE_DIGITS // 3):
        digits, remainder = np.divmod(remainder * 1000, denominator)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _compute_cell_partials(
    audit: DivergenceConfig, stripes: pa.Table, totals: pa.Table
) -> pa.Table:
    """Compute a cell's partial pairwise distances and, for a single-tile cell, each source's top-term candidates."""
    cell = totals.slice(0, 1).to_pylist()[0]
    sources = totals["source"].combine_chunks()
    tiles = totals["tile"].to_numpy()
    tokens = totals["tokens"].to_numpy()
    to_probs = partial(
        probabilities, vocabulary=cell["vocabulary"], smoothing=audit.smoothing
    )
    low, high = (np.flatnonzero(tiles == cell[side]) for side in ("low", "high"))

    def build_rows(
        part: str, source_idx: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        lang, part = (
            pa.repeat(label, len(source_idx)) for label in (cell["lang"], part)
        )
        return pa.table(
            {
                "lang": lang,
                "source": sources.take(source_idx),
                "part": part,
                "item": items,
                "value": values,
            }
        )

    # Shard 0 adds a baseline that treats every vocabulary term as absent from both sources. Each stripe then replaces
    # the baseline for its term with the actual difference.
    absent_probs = to_probs(np.zeros_like(tokens), tokens)
    baseline_diff = np.abs(absent_probs[low, None] - absent_probs[high])
    distances = baseline_diff * (
        cell["vocabulary"] * (cell["shard"] == 0) - len(stripes)
    )
    results = []
    for block in stripes.sort_by("term").combine_chunks().to_batches(TERMS_PER_BLOCK):
        counts = np.zeros((len(sources), len(block)), np.int64)
        term_idx = offsets_to_row_indices(
            counts_to_offsets(pc.list_value_length(block["counts"]).to_numpy())
        )
        counts[
            pc.index_in(block["sources"].flatten(), sources).to_numpy(), term_idx
        ] = block["counts"].flatten()
        source_probs = to_probs(counts, tokens[:, None])
        for position, source in enumerate(low):
            distances[position] += np.abs(
                source_probs[high] - source_probs[source]
            ).sum(axis=1)
        if cell["low"] == cell["high"]:
            excess = (
                source_probs
                - to_probs(block["lang_count"].to_numpy(), cell["lang_tokens"])
            ) * (counts > 0)
            top_idx = np.argsort(-excess, axis=1, kind="stable")[:, : audit.top_terms]
            source_idx, position = np.nonzero(
                np.take_along_axis(excess, top_idx, axis=1) > 0
            )
            term_idx = top_idx[source_idx, position]
            results.append(
                build_rows(
                    "term",
                    source_idx,
                    block["term"].take(term_idx),
                    excess[source_idx, term_idx],
                )
            )

    pair_mask = (low[:, None] < high) | (cell["low"] != cell["high"])
    left, right = (
        side[positions] for side, positions in zip((low, high), np.nonzero(pair_mask))
    )
    results += [
        build_rows("pair", a, sources.take(b), distances[pair_mask])
        for a, b in ((left, right), (right, left))
    ]
    return pa.concat_tables(results)
