"""Toxicity filtering: score each document's full text with a CNN classifier and apply per-language thresholds.

``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels for unknown documents are ignored,
and conflicting labels resolve to toxic. Null text is treated as empty, and a null language forms its own group.
Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, lit, struct

from tillhouse.functions import integer_array, named
from tillhouse.llm import saving, text_cnn
from tillhouse.llm.documents import DOC_ID, TEXT, deduplicate_by_id, split_by_id_bitmap
from tillhouse.llm.tasks import chunk_by_size, map_column
from tillhouse.llm.text_cnn import TextCnn
from tillhouse.operators.joins import skew_join
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
THRESHOLD_SHIFT_PENALTY = 0.1
MIN_LABELS_TO_CALIBRATE = 10


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample: at most ``rows`` documents and ``chars`` characters per class.

    Documents are sampled by a hash of their id and are never truncated. The limits also bound the model size, which
    is 28 bytes per distinct word and stem in the sample.
    """

    rows: int = 5_000
    chars: int = 10_000_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityFilter:
    """A classifier with per-language ``thresholds`` that can be fitted once and applied to any documents.

    Scores range from 0 to 1 and depend only on the text. A document is rejected if its score is at or above its
    language's threshold. Scoring runs map-side, so text is never shuffled, however many documents are rejected.
    """

    model: TextCnn
    thresholds: DataFrame
    default_threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        default_threshold: float = DEFAULT_THRESHOLD,
    ) -> "ToxicityFilter":
        """Train on a sample of the labeled documents, and calibrate the thresholds on all of them."""
        docs = deduplicate_by_id(docs.select("doc_id", "text", "lang"))
        model, (labeled, _) = fit_classifier(docs, labels, limits), split_by_id_bitmap(
            docs, labels
        )
        scores = materialize(_score_documents(labeled, model, expr(DOC_ID)))
        return cls(
            model,
            materialize(calibrate_thresholds(scores, labels, default_threshold)),
            default_threshold,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityFilter":
        """Load a filter written by ``save``."""
        thresholds, arrays = saving.load(spark, path)
        default_threshold = float(arrays.pop("default_threshold"))
        return cls(TextCnn(**arrays), thresholds, default_threshold)

    def save(self, path: str) -> None:
        """Write the filter to a new directory."""
        saving.save(
            path,
            self.thresholds,
            default_threshold=self.default_threshold,
            **vars(self.model),
        )

    def rate(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected``."""
        return self._judged(
            deduplicate_by_id(docs.select("doc_id", "text", "lang")), expr(DOC_ID)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving all columns."""
        classified = self._judged(
            deduplicate_by_id(docs), struct("*").alias("document")
        )
        return classified.filter("NOT rejected").select("document.*")

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        scores = _score_documents(docs, self.model, passthrough_col)
        return (
            skew_join(scores, self.thresholds, "lang", "left", nulls_match=True)
            .withColumn("threshold", coalesce("threshold", lit(self.default_threshold)))
            .selectExpr("*", "score >= threshold AS rejected")
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit a ``ToxicityFilter`` on the labeled documents and return each document's score, threshold and reject flag."""
    return ToxicityFilter.fit(docs, labels, limits, default_threshold).rate(docs)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` rejects, preserving all columns."""
    return ToxicityFilter.fit(docs, labels, limits).keep(docs)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> TextCnn:
    """Train on a sample of the labeled documents. With one class, all texts score as that class; with no labels, 0."""
    labeled = materialize(
        _deduplicate_labels(labels).join(docs.selectExpr(DOC_ID), "doc_id", "left_semi")
    )
    toxic_rate = labeled.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    labeled = labeled.selectExpr("*", f"xxhash64(doc_id, {limits.seed}L) AS draw")
    sampled = union_all(
        labeled.filter(predicate).orderBy("draw").limit(limits.rows)
        for predicate in ("toxic", "NOT toxic")
    )
    sampled = materialize(
        docs.selectExpr(DOC_ID, TEXT).join(broadcast(sampled), "doc_id")
    )
    selected_ids = _select_ids_within_budget(sampled, limits.chars)
    examples = (
        sampled.filter(f"array_contains({integer_array(selected_ids)}, doc_id)")
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = np.array(examples["toxic"].to_pylist(), bool)
    return text_cnn.train(
        examples["text"].to_pylist(), is_toxic, toxic_rate, limits.seed
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold`` for each ``lang``, in steps of 0.01, that maximizes F1 on its labeled documents.

    Deviation from the default is slightly penalized to limit the effect of label noise. Ties go to the higher
    threshold. Languages with too few labels in either class are omitted.
    """
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", *named(bin=f"floor(score * {THRESHOLD_STEPS})"))
        .agg(*named(toxic="count_if(toxic)", clean="count_if(NOT toxic)"))
    )
    candidates = (
        histogram.selectExpr(
            "*", f"explode(sequence(1, {THRESHOLD_STEPS - 1})) AS step"
        )
        .groupBy("lang", "step")
        .agg(
            *named(
                f1="try_divide(2 * sum(IF(bin >= step, toxic, 0)), sum(toxic + IF(bin >= step, toxic + clean, 0)))",
                fewest="least(sum(toxic), sum(clean))",
            )
        )
    )
    penalized_f1 = (
        f"f1 - {THRESHOLD_SHIFT_PENALTY} * abs(step / {THRESHOLD_STEPS} - {default})"
    )
    best_threshold = f"max_by(step, struct({penalized_f1}, step)) / {THRESHOLD_STEPS}"
    return (
        candidates.filter(f"fewest >= {MIN_LABELS_TO_CALIBRATE}")
        .groupBy("lang")
        .agg(*named(threshold=best_threshold))
    )


def _score_documents(
    docs: DataFrame, model: TextCnn, passthrough_col: Column
) -> DataFrame:
    """Return the passthrough column, ``lang`` and ``score`` for every row, without a shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            texts.to_pylist(), lambda text: len(text) + 64, text_cnn.CHARS_PER_PASS
        )
        return pa.array(
            np.concatenate([np.empty(0), *map(broadcast_model.value.scores, chunks)])
        )

    score_col = map_column(docs.sparkSession, expr(TEXT), score_batch, "DOUBLE")
    return docs.select(
        passthrough_col, expr("string(lang) AS lang"), score_col.alias("score")
    )


def _select_ids_within_budget(sampled: DataFrame, max_chars: int) -> list[int]:
    """Return the ids of distinct texts, selected greedily in ``draw`` order, that fit in ``max_chars`` per class."""
    budget = {True: max_chars, False: max_chars}
    ids_by_hash = {}
    candidates = sampled.selectExpr(
        "draw", "doc_id", "toxic", "length(text)", "xxhash64(toxic, text)"
    ).collect()
    for _, doc_id, toxic, length, content_hash in sorted(candidates):
        if length <= budget[toxic] and content_hash not in ids_by_hash:
            budget[toxic], ids_by_hash[content_hash] = budget[toxic] - length, doc_id
    return list(ids_by_hash.values())


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr(DOC_ID, "CAST(toxic AS BOOLEAN) AS toxic").dropna()
    return valid_labels.groupBy("doc_id").agg(*named(toxic="bool_or(toxic)"))
