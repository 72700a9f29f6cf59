"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token-level labels. When only document-level labels are available,
``label_spans`` derives weak labels: Spark counts which cues (words, prefixes and suffixes)
distinguish toxic documents, and the matching tokens in each toxic document become its spans. No
word list is required, so the model can learn any language covered by the labels.

Scoring makes a single pass over each full text, without a shuffle. The forward-backward algorithm
computes each token's probability of being toxic. Consecutive likely tokens form the toxic spans,
and a logistic regression on the top marginals and their density produces the document score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm import crf
from pacegrid.llm.columns import evaluate_once, text_or_empty, unique_column_name
from pacegrid.llm.fitting import fit_logistic, sigmoid
from pacegrid.llm.tasks import (
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    expand_ranges,
    broadcast_model,
    build_struct_array,
)
from pacegrid.llm.tokens import TokenBatch
from pacegrid.operators.sampling import sample_by_hash
from pacegrid.storage import materialize, release, releasing_steps

SPANS_SCHEMA = "array<struct<start: int, end: int, probability: double>>"

Batches = Iterator[pa.RecordBatch]

_SKETCH_SIZE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``documents_per_class`` documents per class are sampled by id hash and read in full. A cue
    must be at least ``min_lift`` times as frequent in toxic documents as in clean ones, and at most
    ``max_cues`` are kept. A token is labelled toxic if its cue score exceeds ``min_share_of_best``
    times the highest in its document. The CRF is fitted on up to ``passages_per_class`` passages
    with a toxic token and as many without, each at most ``passage_tokens`` tokens long.
    """

    documents_per_class: int = 10_000
    min_lift: float = 15.0
    max_cues: int = 50_000
    min_share_of_best: float = 0.25
    passages_per_class: int = 8_000
    passage_tokens: int = 16
    ridge: float = 0.1
    iterations: int = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF tagger and the coefficients that map its marginals to a document score."""

    features: pa.Array
    weights: crf.CrfWeights
    calibration: tuple[float, ...] = (-4.0, 7.0, 3.0, 0.0)

    def marginals(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        chain = crf.Chain(
            tokens.words, tokens.feature_ids(self.features), tokens.is_first
        )
        return crf.inside_marginals(chain, self.weights)


def _extract_toxic_spans(tokens: TokenBatch, marginals: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive tokens with a toxicity probability above 0.5."""
    toxic_indices = np.flatnonzero(marginals > 0.5)
    span_offsets = np.flatnonzero(
        (np.diff(toxic_indices, prepend=-2) > 1) | tokens.is_first[toxic_indices]
    )
    starts, ends = tokens.extents(toxic_indices)
    spans = build_struct_array(
        start=starts[span_offsets].astype(np.int32),
        end=np.maximum.reduceat(ends, span_offsets).astype(np.int32),
        probability=np.maximum.reduceat(marginals[toxic_indices], span_offsets),
    )
    return build_list_array(
        spans,
        np.bincount(
            tokens.rows[toxic_indices[span_offsets]], minlength=len(tokens.counts)
        ),
    )


def _per_text_max(tokens: TokenBatch, values: np.ndarray) -> np.ndarray:
    maxima = np.zeros(len(tokens.counts))
    maxima[tokens.counts > 0] = np.maximum.reduceat(
        values, np.flatnonzero(tokens.is_first)
    )
    return maxima


def _compute_document_features(tokens: TokenBatch, marginals: np.ndarray) -> np.ndarray:
    """Compute per-text features that do not scale with text length.

    The features are an intercept, the top two marginals and the square root of the mean marginal.
    """
    maxima = _per_text_max(tokens, marginals)
    max_indices = np.flatnonzero(marginals == maxima[tokens.rows])
    without_max = marginals.copy()
    without_max[max_indices[np.diff(tokens.rows[max_indices], prepend=-1) > 0]] = 0
    mean = np.bincount(tokens.rows, marginals, len(maxima)) / np.maximum(
        tokens.counts, 1
    )
    return np.column_stack(
        [
            np.ones(len(maxima)),
            maxima,
            _per_text_max(tokens, without_max),
            np.sqrt(mean),
        ]
    )


def _count_cues(batches: Batches) -> Batches:
    """Yield each cue's weighted toxic document count and log-scaled class counts, per batch."""
    for batch in batches:
        tokens = TokenBatch(batch["text"])
        num_texts = len(batch)
        cues = pc.unique(pa.concat_arrays(tokens.features()))
        feature_ids = tokens.feature_ids(cues).astype(np.int64)
        # A short word's prefixes and suffixes equal the word itself, so count it only once.
        count_mask = np.vstack(
            [np.ones(feature_ids.shape[1], bool), feature_ids[1:] != feature_ids[0]]
        )[:, tokens.words]
        pair_keys, counts = np.unique_counts(
            (feature_ids[:, tokens.words] * num_texts + tokens.rows)[count_mask]
        )
        cue_ids, row_indices = np.divmod(pair_keys, num_texts)
        weights = batch["weight"].to_numpy()[row_indices]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
        scaled_counts = weights * (1 + np.log(counts))
        contributions = {
            "documents": weights * is_toxic,
            "toxic": scaled_counts * is_toxic,
            "clean": scaled_counts * ~is_toxic,
        }
        totals = {
            name: np.bincount(cue_ids, values, len(cues)) * 1.0
            for name, values in contributions.items()
        }
        yield pa.record_batch({"cue": cues, **totals})


def _select_significant_cues(
    examples_df: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Return each statistically significant ``cue`` and its log-likelihood ratio, ``evidence``."""
    counts_df = materialize(
        examples_df.mapInArrow(
            _count_cues, "cue string, documents double, toxic double, clean double"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("documents", "toxic", "clean")))
    )
    num_candidates, toxic_total, clean_total = counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    toxic_fraction = ((toxic_total or 0) + 1) / (
        (toxic_total or 0) + (clean_total or 0) + 2
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")

    def log_likelihood_term(count: Column, expected_fraction: float) -> Column:
        ratio = F.try_divide(count, (toxic_count + clean_count) * expected_fraction)
        return F.coalesce(count * F.log(ratio), F.lit(0.0))

    log_likelihood_ratio = log_likelihood_term(
        toxic_count, toxic_fraction
    ) + log_likelihood_term(clean_count, 1 - toxic_fraction)
    cues = (
        counts_df.filter(F.col("documents") > 1)
        .filter(
            toxic_count * (1 - toxic_fraction)
            >= config.min_lift * clean_count * toxic_fraction
        )
        .select("cue", F.round(log_likelihood_ratio, 6).alias("evidence"))
        .filter(F.col("evidence") >= math.log(num_candidates + 1))
        .orderBy(F.desc("evidence"), "cue")
        .limit(config.max_cues)
        .toArrow()
    )
    release(counts_df)
    return cues


def label_spans(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Add weakly labelled ``spans`` derived from the ``text``, ``toxic`` and ``weight`` columns."""
    cue_table = _select_significant_cues(examples_df, config)
    cues = cue_table["cue"].combine_chunks()
    cue_scores = np.r_[cue_table["evidence"].to_numpy(), 0]

    def infer_spans(texts: pa.Array, is_toxic: pa.Array) -> pa.Array:
        tokens = TokenBatch(texts)
        token_scores = cue_scores[tokens.feature_ids(cues)].max(axis=0)[tokens.words]
        token_scores *= is_toxic.to_numpy(zero_copy_only=False)[tokens.rows]
        thresholds = _per_text_max(tokens, token_scores) * config.min_share_of_best
        return _extract_toxic_spans(
            tokens, (token_scores > thresholds[tokens.rows]).astype(float)
        )

    return examples_df.withColumn(
        "spans", F.arrow_udf(infer_spans, SPANS_SCHEMA)("text", "toxic")
    )


def _build_tagged_passages(
    texts: pa.Array, spans: pa.Array, max_tokens: int
) -> pa.Array:
    """Split texts into passages of up to ``max_tokens``; tokens overlapping a span get tag 1."""
    tokens = TokenBatch(texts)
    flat_spans = spans.flatten()
    starts, ends = tokens.extents(np.arange(len(tokens.rows)))
    # Pack the row index into the high bits so that offsets are sorted across all texts.
    token_rows = tokens.rows << 32
    span_rows = (
        np.repeat(np.arange(len(texts)), pc.list_value_length(spans).to_numpy()) << 32
    )
    span_starts, span_ends = (
        span_rows + flat_spans.field(field).to_numpy() for field in ("start", "end")
    )
    start_indices = np.searchsorted(token_rows + ends, span_starts, side="right")
    stop_indices = np.searchsorted(token_rows + starts, span_ends)
    tags = np.zeros(len(tokens.rows), np.int8)
    tags[expand_ranges(start_indices, np.maximum(stop_indices - start_indices, 0))] = 1

    is_passage_start = (
        np.arange(len(tags)) - lengths_to_offsets(tokens.counts)[tokens.rows]
    ) % max_tokens == 0
    lengths = np.diff(np.flatnonzero(is_passage_start), append=len(tags))
    words = build_list_array(tokens.spellings.take(tokens.words), lengths)
    passages = build_struct_array(
        text=pc.binary_join(words, " "), tags=build_list_array(tags, lengths)
    )
    return build_list_array(
        passages, np.bincount(tokens.rows[is_passage_start], minlength=len(texts))
    )


def fit_tagger(
    annotated_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the CRF on rows of ``text`` and toxic ``spans`` (``start``, ``end`` in code points).

    Null spans indicate a clean text. If there are no toxic tokens, the model predicts none.
    """
    limit_arrow_batch_size(annotated_df.sparkSession)
    passages_udf = F.arrow_udf(
        lambda texts, spans: _build_tagged_passages(
            texts, spans, config.passage_tokens
        ),
        "array<struct<text: string, tags: array<tinyint>>>",
    )
    spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span["start"] < span["end"]
    )
    passages_df = materialize(
        annotated_df.select(
            F.inline(passages_udf(text_or_empty("text"), spans))
        ).distinct()
    )
    has_toxic = F.array_max("tags") == 1
    toxic_sample, clean_sample = (
        sample_by_hash(
            passages_df.filter(condition), config.passages_per_class
        ).toArrow()
        for condition in (has_toxic, ~has_toxic)
    )
    release(passages_df)
    if not len(toxic_sample):
        all_clean_weights = crf.CrfWeights(np.zeros(1), np.array([[0.0, -30.0]] * 3))
        return ToxicityModel(pa.array([], pa.string()), all_clean_weights)

    sample = pa.concat_tables([toxic_sample, clean_sample])
    tokens = TokenBatch(sample["text"].combine_chunks())
    tags = sample["tags"].combine_chunks().flatten().to_numpy()
    # Features never seen on a toxic token can only be negative evidence, so they share one weight.
    toxic_words = np.unique(tokens.words[tags == 1])
    features = pc.unique(
        pa.concat_arrays([values.take(toxic_words) for values in tokens.features()])
    )
    chain = crf.Chain(tokens.words, tokens.feature_ids(features), tokens.is_first)
    weights = crf.fit(chain, tags, len(features) + 1, config.ridge, config.iterations)
    return ToxicityModel(features, weights)


def _with_duplicate_weights(sample_df: DataFrame) -> DataFrame:
    """Weight examples so that each group of exact or near duplicates sums to about 1.

    Duplicates share most of their smallest shingle hashes; unrelated texts share almost none.
    """

    def compute_minhash_sketch(words: Column) -> Column:
        shingle_hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.slice(F.sort_array(F.array_distinct(shingle_hashes)), 1, _SKETCH_SIZE)

    sketch_hash = F.explode(evaluate_once(F.split("text", " "), compute_minhash_sketch))
    sketches_df = materialize(sample_df.select("example", sketch_hash.alias("hash")))
    hash_counts_df = sketches_df.join(sketches_df.groupBy("hash").count(), "hash")
    weights_df = hash_counts_df.groupBy("example").agg(
        (1 / F.median("count")).alias("weight")
    )
    # Safe to broadcast: there is one row per document in the bounded sample.
    return sample_df.join(F.broadcast(materialize(weights_df)), "example").drop(
        "example"
    )


def _sample_per_class(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` labelled texts per class, one per id, without shuffling text."""
    labels_by_id = labels_df.join(docs_df.select("id"), "id", "left_semi").groupBy("id")
    doc_labels_df = materialize(labels_by_id.agg(F.max("toxic").alias("toxic")))
    is_toxic = F.col("toxic")
    toxic_df, clean_df = (
        sample_by_hash(doc_labels_df.filter(condition), max_per_class)
        for condition in (is_toxic, ~is_toxic)
    )
    sampled_df = docs_df.join(F.broadcast(toxic_df.union(clean_df)), "id")
    texts_df = materialize(sampled_df.withColumn("example", F.xxhash64("text")))
    # Any number of texts may share an id, so pick one per id to keep the sample bounded.
    min_hashes_df = materialize(
        texts_df.groupBy("id").agg(F.min("example").alias("example"))
    )
    return texts_df.join(
        F.broadcast(min_hashes_df), ["id", "example"], "left_semi"
    ).drop("id")


def _calibrate(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    def extract_features(texts: pa.Array) -> pa.Array:
        tokens = TokenBatch(texts)
        doc_features = _compute_document_features(tokens, model.marginals(tokens))
        return build_list_array(
            doc_features.ravel(), np.full(len(doc_features), doc_features.shape[1])
        )

    features_expr = F.arrow_udf(extract_features, "array<double>")("text").alias(
        "summary"
    )
    table = (
        examples_df.groupBy(features_expr, "toxic")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    features = (
        table["summary"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    coefficients = fit_logistic(
        features, table["toxic"].to_numpy(), table["weight"].to_numpy(), ridge=0.05
    )
    return replace(model, calibration=tuple(coefficients.round(3)))


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels_df`` marks as toxic (1) or clean (0).

    Null labels, null ids and labels with no matching document are ignored; an id with conflicting
    labels is treated as toxic. If several texts share an id, the one with the smallest hash is
    used. Duplicate texts and rows are weighted to count about once. If there is no training
    signal, for example with empty inputs, the model gives every text the same low score.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    doc_id = F.col(id_column).alias("id")
    label = F.col(label_column).cast("boolean").alias("toxic")
    texts_df = docs_df.select(doc_id, text_or_empty(text_column).alias("text"))
    with releasing_steps(docs_df.sparkSession):
        sample_df = _sample_per_class(
            texts_df, labels_df.select(doc_id, label), config.documents_per_class
        )
        examples_df = _with_duplicate_weights(sample_df)
        model = fit_tagger(label_spans(examples_df, config), config)
        return _calibrate(model, examples_df) if len(model.features) else model


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and toxic ``spans`` with code point offsets.

    Existing columns with those names are overwritten; all others are preserved. Texts are never
    truncated. Null and empty texts get the lowest score and no spans. Rows are scored
    independently, so duplicates get the same score and empty input produces empty output.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    model_broadcast = broadcast_model(docs_df.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = TokenBatch(texts)
        marginals = model_broadcast.value.marginals(tokens)
        score = sigmoid(
            _compute_document_features(tokens, marginals)
            @ model_broadcast.value.calibration
        )
        return build_struct_array(
            score=score.round(9), spans=_extract_toxic_spans(tokens, marginals.round(9))
        )

    temp_column = unique_column_name(docs_df, "tagged")
    prediction = F.arrow_udf(
        score_batch, f"struct<score: double, spans: {SPANS_SCHEMA}>"
    )(text_or_empty(text_column))
    output_columns = {field: F.col(temp_column)[field] for field in ("score", "spans")}
    return (
        docs_df.withColumn(temp_column, prediction)
        .withColumns(output_columns)
        .drop(temp_column)
    )
