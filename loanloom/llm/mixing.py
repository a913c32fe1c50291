"""Compute sampling rates that rebalance a corpus to target token shares per domain and per source.

A document's domain membership is soft (its posterior) and its source membership is hard. With ``A`` holding each
document's token count times these memberships, the rates ``r`` minimise ``|A r - targets|`` subject to
``0 <= r <= max_rate``.
"""

import math
import warnings
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanloom.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    slice_by_text_bytes,
)
from loanloom.llm.domains import DomainClassifier
from loanloom.llm.staging import (
    BYTES_PER_TASK,
    MeasuredFrame,
    join_lookup,
    map_batches,
    measured,
    spread,
    uniform,
)
from loanloom.llm.tokenizing import ENCODING_BYTES, broadcast_tokenizer, load_encoder
from loanloom.runtime import written

_EPSILON = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Target token shares for the mixture. Domains and sources that are not listed are unconstrained.

    ``source_shares`` may be a DataFrame of any size with ``source`` and ``share`` columns.
    The mixture targets ``size`` times the corpus token count, and no document's sampling rate exceeds ``max_rate``.
    Fitting stops when the shares are within ``tolerance`` or stop changing. If ``max_steps`` iterations are reached
    first, it stops with a warning.
    """

    domain_shares: Mapping[str, float]
    source_shares: Mapping[str, float] | DataFrame = field(default_factory=dict)
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        for shares in (self.domain_shares, self.source_shares):
            if not isinstance(shares, DataFrame):
                _validate_shares(min(shares.values(), default=0), sum(shares.values()))
        if not 0 < self.size <= self.max_rate:
            raise ValueError("The size must be positive and within max_rate.")


def _validate_shares(min_share: float, total_share: float) -> None:
    if min_share < 0 or total_share > 1 + 1e-9:
        raise ValueError("Shares may not be negative or add up to more than 1.")


def tempered_source_shares(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a temperature-scaled ``share`` for every non-null ``source`` that has text.

    Their combined share is redistributed in proportion to ``size ** exponent``, which downweights dominant sources.
    """
    sizes_df = measured(
        documents.groupBy("source").agg(F.sum(octet_length("text")).alias("size"))
    ).frame
    is_valid = col("source").isNotNull() & (col("size") > 0)
    weight = F.pow("size", exponent)
    valid_share = try_divide(F.sum(when(is_valid, col("size"))), F.sum("size"))
    scale = sizes_df.agg(valid_share / F.sum(when(is_valid, weight))).first()[0] or 0.0
    return sizes_df.filter(is_valid).select("source", (scale * weight).alias("share"))


def compute_mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Compute a sampling rate for each input row.

    Returns ``doc_id``, ``source``, ``n_tokens``, the most likely ``domain``, ``posteriors``, ``rate``, ``copies`` and
    ``miss``. ``posteriors`` are ordered by ``classifier.domains``. ``copies`` is the rate after unbiased, hash-based
    stochastic rounding. Infeasible targets get a least-squares fit. ``miss`` is the residual error as a share of the
    mixture: the larger of the worst domain's error and the total error across sources.

    Token counts include a separator, so null or empty text has one token. Very long text is counted and classified
    without truncation. Ties between domains are broken by name. Duplicate rows are each counted and get the same
    result, and a null source has no target. Other columns are ignored, and empty input produces no rows.
    """
    return _rate_documents(documents, classifier, config, tokenizer_path).drop("draw")


def resample_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by :func:`compute_mixing_rates`, preserving all columns."""
    rates_df = _rate_documents(documents, classifier, config, tokenizer_path)
    copy_counts = measured(
        rates_df.filter(col("copies") > 0)
        .groupBy("draw")
        .agg(F.max("copies").alias("copies"))
    )
    sampled_df = join_lookup(
        documents.select(_sampling_hash(config), struct("*").alias("row")),
        copy_counts,
        "draw",
    )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_hash(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "source", "text").alias("draw")


def _rate_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    tokenizer_path: str | None,
) -> DataFrame:
    input_df = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        _sampling_hash(config),
        "text",
    )
    annotate_fn = partial(
        _annotate_batches,
        broadcast_tokenizer(documents.sparkSession, tokenizer_path),
        classifier,
    )
    schema = (
        "doc_id long, source string, draw long, n_tokens long, posteriors array<double>"
    )
    annotated_df = measured(
        map_batches(spread(input_df), annotate_fn, schema), 8 * F.size("posteriors")
    ).frame

    history, sources, error = _fit_rates(annotated_df, config, classifier.domains)
    rates_df = map_batches(
        _join_source_state(annotated_df, sources),
        history.rate_batches,
        f"{schema}, rate double",
    )
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    top_domain = get(
        domain_names,
        (array_position("posteriors", array_max("posteriors")) - 1).cast("int"),
    )
    copies = floor(col("rate") + uniform(col("draw"))).cast("int")
    return rates_df.select(
        "doc_id",
        "source",
        "draw",
        "n_tokens",
        top_domain.alias("domain"),
        "posteriors",
        "rate",
        copies.alias("copies"),
    ).withColumn("miss", lit(error))


def _annotate_batches(
    tokenizer: Broadcast,
    classifier: DomainClassifier,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer.value)
    for batch in slice_by_text_bytes(batches, ENCODING_BYTES):
        posteriors = np.vstack(
            [
                classifier.posteriors(chunk["text"])
                for chunk in slice_by_text_bytes([batch])
            ]
        )
        with_token_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(encoder.count(batch["text"]) + 1)
        )
        yield with_token_counts.append_column(
            "posteriors", matrix_to_list_array(posteriors)
        )


@dataclass(frozen=True)
class _DescentHistory:
    """The projected gradient steps taken so far.

    Each step stores one value per target, from which a task derives each document's gradient. Tasks replay the steps,
    so rates are never written or shuffled between iterations. Domain values are stored here, while source values are
    joined to the documents. Each document's gradient is divided by the ``supply`` (corpus token share) of its domains
    and source, which makes a step size of 1 safe.

    These steps converge slowly for a source that is much smaller than the domains. The first ``relative_steps``
    therefore weight each residual by its inverse supply, so that all targets converge at the same rate.
    """

    recipe: MixtureConfig
    domains: tuple[str, ...]
    supply: np.ndarray | None = None
    steps: tuple[np.ndarray, ...] = ()
    relative_steps: int = 0

    @property
    def targets(self) -> np.ndarray:
        return np.array(
            [
                self.recipe.domain_shares[name]
                for name in self.domains
                if name in self.recipe.domain_shares
            ]
        )

    def _memberships(self, batch: pa.RecordBatch) -> np.ndarray:
        target_indices = [
            index
            for index, name in enumerate(self.domains)
            if name in self.recipe.domain_shares
        ]
        return list_array_to_matrix(batch["posteriors"])[:, target_indices]

    def _replay(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Replay all steps, and return the rates and the weighted squares of their last updates."""
        memberships = self._memberships(batch)
        has_target = np.asarray(batch["steps"].is_valid())
        rates = np.full(len(batch), float(self.recipe.size))
        if not self.steps:
            return rates, np.zeros(len(batch))
        source_steps = np.asarray(pc.list_flatten(batch["steps"])).reshape(
            -1, len(self.steps)
        )
        relative_scale = memberships.sum(axis=1) + has_target
        absolute_scale = (
            memberships @ self.supply + batch["supply"].fill_null(0).to_numpy()
        )
        for step_idx, step in enumerate(self.steps):
            gradient = memberships @ step
            scale = relative_scale if step_idx < self.relative_steps else absolute_scale
            gradient[has_target] += source_steps[:, step_idx]
            prev_rates = rates
            rates = np.clip(
                rates - gradient / np.maximum(scale, _EPSILON), 0, self.recipe.max_rate
            )
        return rates, scale * (rates - prev_rates) ** 2

    def rate_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["supply", "steps"]).append_column(
                "rate", pa.array(self._replay(batch)[0])
            )

    def sum_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums for each batch.

        Rows keyed by ``place`` hold the squared norm of the last update, then the expected token count of each
        targeted domain. Rows keyed by ``source`` hold the expected token count of each targeted source.
        """
        for batch in batches:
            token_counts, (rates, squared_updates) = batch[
                "n_tokens"
            ].to_numpy(), self._replay(batch)
            sums = np.array(
                [
                    token_counts @ squared_updates,
                    *(token_counts * rates) @ self._memberships(batch),
                ]
            )
            null_sources = pa.nulls(len(sums), batch["source"].type)
            yield pa.record_batch(
                {"source": null_sources, "place": np.arange(len(sums)), "value": sums}
            )
            if (has_target := np.asarray(batch["steps"].is_valid())).any():
                encoded_sources = batch["source"].filter(has_target).dictionary_encode()
                sums = np.bincount(
                    encoded_sources.indices.to_numpy(),
                    (token_counts * rates)[has_target],
                )
                null_indices = pa.nulls(len(sums), pa.int64())
                yield pa.record_batch(
                    {
                        "source": encoded_sources.dictionary,
                        "place": null_indices,
                        "value": sums,
                    }
                )


class _IterationState(NamedTuple):
    """Solver state after an iteration.

    ``sources`` holds each source's ``target``, ``supply``, ``steps`` and ``residual``. ``miss`` is the residual
    error, ``harm`` is the increase in loss from the last step, and ``next_length`` is the next step size.
    """

    descent: _DescentHistory
    sources: MeasuredFrame
    domain_residual: np.ndarray
    miss: float = math.inf
    change: float = math.inf
    harm: float = 0.0
    next_length: float = 1.0


def _materialize_sources(sources_df: DataFrame) -> MeasuredFrame:
    return measured(
        sources_df, octet_length("source") + 8 * array_size("steps"), written
    )


def _build_source_targets(
    annotated_df: DataFrame, config: MixtureConfig
) -> MeasuredFrame:
    shares = config.source_shares
    if not isinstance(shares, DataFrame):
        columns = {
            "source": pa.array(list(shares), pa.string()),
            "share": np.array(list(shares.values()), float),
        }
        shares = annotated_df.sparkSession.createDataFrame(pa.table(columns))
    by_source = shares.filter(col("source").isNotNull()).groupBy(
        col("source").cast("string").alias("source")
    )
    initial_state = {
        "supply": lit(None).cast("double"),
        "steps": array().cast("array<double>"),
        "residual": lit(0.0),
    }
    sources = _materialize_sources(
        by_source.agg(F.sum("share").cast("double").alias("target")).withColumns(
            initial_state
        )
    )
    if sources.rows:
        _validate_shares(*sources.frame.agg(F.min("target"), F.sum("target")).first())
    return sources


def _join_source_state(annotated_df: DataFrame, sources: MeasuredFrame) -> DataFrame:
    joined_df = join_lookup(annotated_df, sources, "source", "left", spread_by=["draw"])
    return joined_df.select(*annotated_df.columns, "supply", "steps")


def _run_iteration(
    annotated_df: DataFrame,
    total_tokens: int,
    prev_state: _IterationState,
    step_size: float,
    is_relative: bool,
) -> _IterationState:
    """Take one gradient step and return the new state. The first iteration only computes the supplies."""
    history = prev_state.descent
    sources_df = prev_state.sources.frame
    size = prev_state.descent.recipe.size
    domain_weights = 1 / np.maximum(history.supply, _EPSILON) if is_relative else 1.0
    source_weight = 1 / greatest("supply", lit(_EPSILON)) if is_relative else lit(1.0)
    if history.supply is not None:
        steps = (
            *history.steps,
            step_size * domain_weights * prev_state.domain_residual,
        )
        history = replace(
            history, steps=steps, relative_steps=history.relative_steps + is_relative
        )
        sources_df = sources_df.withColumn(
            "steps", array_append("steps", source_weight * col("residual") * step_size)
        )

    joined_df = _join_source_state(
        annotated_df, replace(prev_state.sources, frame=sources_df)
    )
    partial_sums_df = map_batches(
        joined_df, history.sum_batches, "source string, place long, value double"
    )
    merged_df = (
        partial_sums_df.unionByName(sources_df, allowMissingColumns=True)
        .groupBy("source", "place")
        .agg(
            (coalesce(F.sum("value"), lit(0.0)) / total_tokens).alias("value"),
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("target", "supply", "steps", "residual")
            ),
        )
    )
    source_residual = col("value") - size * col("target")
    supply = coalesce("supply", col("value") / size)
    merged_df = merged_df.withColumns(
        {
            "supply": supply,
            "change": source_residual - col("residual"),
            "residual": source_residual,
        }
    )
    materialized = _materialize_sources(
        merged_df.coalesce(1 + prev_state.sources.size // BYTES_PER_TASK)
    )

    # Sum the errors across sources, since each long-tail source alone would fall below any tolerance.
    totals_df = materialized.frame.groupBy("place").agg(
        F.sum("value").alias("value"),
        F.sum(F.abs("residual")).alias("miss"),
        F.sum(F.abs("change")).alias("change"),
        F.sum(source_weight * expr("change * (2 * residual - change)")).alias("harm"),
        F.sum(source_weight * expr("change * change")).alias("bend"),
    )
    totals_by_index = {row.place: row for row in totals_df.coalesce(1).collect()}
    source_error, source_change, source_loss_delta, curvature = totals_by_index.pop(
        None, [0.0] * 6
    )[2:]
    squared_update_norm, *shares = (
        totals_by_index[index].value for index in sorted(totals_by_index)
    )
    domain_residual = np.array(shares) - size * history.targets
    domain_change = domain_residual - prev_state.domain_residual
    curvature += domain_weights * domain_change @ domain_change
    return _IterationState(
        (
            replace(history, supply=np.array(shares) / size)
            if history.supply is None
            else history
        ),
        replace(
            materialized,
            frame=materialized.frame.filter(col("place").isNull()).select(
                *sources_df.columns
            ),
        ),
        domain_residual,
        miss=np.abs(domain_residual).max(initial=source_error),
        change=np.abs(domain_change).max(initial=source_change),
        harm=source_loss_delta
        + domain_weights * domain_change @ (2 * domain_residual - domain_change),
        next_length=(
            max(1.0, float(squared_update_norm / curvature)) if curvature else 1.0
        ),
    )


def _fit_rates(
    annotated_df: DataFrame, config: MixtureConfig, domains: tuple[str, ...]
) -> tuple[_DescentHistory, MeasuredFrame, float]:
    """Fit the rates by projected gradient descent with Barzilai-Borwein step sizes.

    A step larger than 1 is rejected if it increases the loss. Relative steps use up to half of the iterations. If
    targets are still unmet, fitting continues with unweighted least squares.
    """
    # The history is serialized to executors, so it must not reference a DataFrame.
    history = _DescentHistory(replace(config, source_shares={}), domains)
    sources = _build_source_targets(annotated_df, config)
    total_tokens = annotated_df.agg(F.sum("n_tokens")).first()[0]
    tolerance = config.tolerance * config.size
    if not total_tokens or not len(history.targets) + sources.rows:
        return history, sources, 0.0
    best = _run_iteration(
        annotated_df,
        total_tokens,
        _IterationState(history, sources, 0 * history.targets),
        0.0,
        False,
    )
    step_size, is_relative = 1.0, sources.rows > 0
    for iteration in range(config.max_steps):
        if best.miss <= tolerance:
            break
        trial = _run_iteration(annotated_df, total_tokens, best, step_size, is_relative)
        if step_size > 1 and trial.harm > 0:
            step_size = 1.0
            continue
        best, step_size = trial, trial.next_length
        if is_relative and (
            best.change <= tolerance / 10 or 2 * (iteration + 1) >= config.max_steps
        ):
            step_size, is_relative = 1.0, False
        elif best.change <= tolerance / 100:
            break
    else:
        if best.miss > tolerance:
            warnings.warn(
                f"The shares still miss by {best.miss / config.size:.2g} after max_steps.",
                stacklevel=4,
            )
    return best.descent, best.sources, float(best.miss / config.size)
