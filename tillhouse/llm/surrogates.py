"""PII pseudonymization with realistic surrogate values, so that texts still read naturally.

An entity maps to the same surrogate across all documents and spellings, and surrogates are unique within each kind.
A surrogate never collides with a real value of the same kind anywhere in the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.llm.documents import DOC_ID, deduplicate_by_id, split_by_id_bitmap
from tillhouse.llm.entities import PiiEntities, match_original_format
from tillhouse.llm.tasks import map_rows
from tillhouse.operators.joins import skew_join
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import materialize

CANDIDATES_PER_PASS = 4
MIN_KEY_BYTES = 16


def replace_personal_data(
    docs: DataFrame, key: bytes, entities: PiiEntities = PiiEntities()
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, and the ``spans`` (``kind``, ``start``, ``end``) of its surrogates.

    The result is deterministic for a given corpus and secret ``key``. Texts are scanned in full, and only PII mentions
    change. A null text stays null, ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty
    input returns an empty result. Detected PII is written to the checkpoint folder, so secure it like the corpus.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    docs = deduplicate_by_id(docs.selectExpr(DOC_ID, "make_valid_utf8(text) AS text"))
    schema = "doc_id LONG, start INT, end INT, kind STRING, value STRING"
    mentions = materialize(map_rows(docs, partial(_extract_mentions, entities), schema))
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), key, entities
    )
    replacements = materialize(
        skew_join(mentions, surrogates, ["kind", "value"])
        .groupBy("doc_id")
        .agg(
            *named(
                replacements="sort_array(collect_list(struct(start, end, kind, surrogate)))"
            )
        )
    )
    candidate_docs, clean_docs = split_by_id_bitmap(docs, replacements)
    spans_type = "ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    rows = map_rows(
        candidate_docs.join(replacements, "doc_id", "left"),
        _apply_replacements,
        f"doc_id LONG, text STRING, spans {spans_type}",
    )
    return rows.union(
        clean_docs.selectExpr("*", f"CAST(array() AS {spans_type}) AS spans")
    )


def assign_surrogates(
    values: DataFrame, key: bytes, entities: PiiEntities = PiiEntities()
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Each pass generates a few candidates per unassigned value and rejects those that are real values or already assigned.
    A candidate shared by several values goes to the lowest ``(attempt, value)``. Each value gets its first remaining one.
    """
    unassigned = materialize(values)
    reserved = unassigned.selectExpr("kind", "value AS surrogate")
    assignments = []
    for first_attempt in count(0, CANDIDATES_PER_PASS):
        generate_candidates = partial(
            _generate_candidates,
            entities,
            key,
            range(first_attempt, first_attempt + CANDIDATES_PER_PASS),
        )
        accepted = materialize(
            map_rows(
                unassigned,
                generate_candidates,
                "kind STRING, value STRING, attempt INT, surrogate STRING",
            )
            .groupBy("kind", "surrogate")
            .agg(*named(claim="min(struct(attempt, value))"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "claim.value")
            .agg(*named(surrogate="min_by(surrogate, claim.attempt)"))
        )
        assignments.append(accepted)
        reserved = reserved.unionByName(accepted.drop("value"))
        unassigned = materialize(
            unassigned.join(accepted, ["kind", "value"], "left_anti")
        )
        if unassigned.isEmpty():
            return union_all(assignments)


def _extract_mentions(entities: PiiEntities, rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (doc_id, *mention)
        for doc_id, text in rows
        for mention in entities.find(text or "")
    )


def _generate_candidates(
    entities: PiiEntities, key: bytes, attempts: range, rows: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        (*entity, attempt, entities.surrogate(key, *entity, attempt))
        for entity in rows
        for attempt in attempts
    )


def _apply_replacements(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, replacements in rows:
        parts, spans, cursor, length_delta = [], [], 0, 0
        for start, end, kind, surrogate in (
            replacement.values() for replacement in replacements or ()
        ):
            formatted = match_original_format(text[start:end], kind, surrogate)
            parts += text[cursor:start], formatted
            spans.append(
                (kind, start + length_delta, start + length_delta + len(formatted))
            )
            cursor = end
            length_delta = length_delta + len(formatted) - (end - start)
        yield doc_id, "".join(parts) + text[cursor:] if parts else text, spans
