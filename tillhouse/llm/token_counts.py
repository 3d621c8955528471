"""Token counts that are updated incrementally after edits, without re-encoding entire documents.

Counts use the byte-level BPE defined by a ``.tiktoken`` rank file. Null text is treated as empty and has no tokens.
Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.llm.documents import DOC_ID, TEXT, deduplicate_by_id
from tillhouse.llm.tasks import map_rows
from tillhouse.llm.token_trees import TokenTree
from tillhouse.llm.vocabularies import byte_tokenizer, broadcast_vocabulary
from tillhouse.sources.scratch import materialize

EDITS_PER_BUNDLE = 4096
TREE_SCHEMA = "doc_id LONG, text STRING, tree BINARY, tokens LONG"


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``tokens`` count, and the serialized ``tree`` to store for ``apply_edits``."""
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def build_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        count = byte_tokenizer(ranks.value).count
        for doc_id, text in rows:
            tree = TokenTree(text, count)
            yield doc_id, text, tree.stored(), tree.tokens

    return map_rows(
        deduplicate_by_id(docs.select("doc_id", "text")).selectExpr(DOC_ID, TEXT),
        build_trees,
        TREE_SCHEMA,
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, ranks_path: str
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``, adding ``tokens_before``, ``edits`` and ``reencoded_chars``.

    An edit replaces ``deleted`` code points at offset ``start`` of document ``doc_id`` with ``inserted``. Each
    document's edits are applied sequentially in ``revision`` order. Edits that share a revision are deduplicated to the
    first by start, deleted and inserted, so a redelivered edit is applied once. Edits with a null revision, a null
    start or an unknown document are ignored. A null ``deleted`` or ``inserted`` deletes or inserts nothing.

    Edits are grouped into batches of bounded size, so a document can have any number of them. If there are few edits,
    the text is not shuffled.
    """
    ranks = broadcast_vocabulary(token_counts.sparkSession, ranks_path)
    edit_fields = "bigint(start) AS start, coalesce(bigint(deleted), 0) AS deleted, coalesce(inserted, '') AS inserted"
    edit_batches = (
        edits.dropna(subset=["doc_id", "revision", "start"])
        .selectExpr(
            DOC_ID, "bigint(revision) AS revision", f"struct({edit_fields}) AS change"
        )
        .groupBy("doc_id", "revision")
        .agg(*named(change="min(change)"))
        .groupBy("doc_id", *named(bundle=f"revision DIV {EDITS_PER_BUNDLE}"))
        .agg(
            *named(changes="sort_array(collect_list(struct(revision, change))).change")
        )
    )
    # A left join puts all matches for a row in one partition, so a local sort orders each document's batches.
    joined = token_counts.select("doc_id", "text", "tree").join(
        materialize(edit_batches), "doc_id", "left"
    )
    joined = joined.sortWithinPartitions("doc_id", "bundle").select(
        "doc_id", "text", "tree", "changes"
    )

    def update_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        count = byte_tokenizer(ranks.value).count
        for doc_id, doc_rows in groupby(rows, itemgetter(0)):
            tree, num_edits = None, 0
            for _, text, serialized_tree, changes in doc_rows:
                if tree is None:
                    tree = TokenTree(text, count, serialized_tree)
                    tokens_before = tree.tokens
                for num_edits, change in enumerate(changes or (), num_edits + 1):
                    tree.edit(**change)
            yield doc_id, tree.text, tree.stored(), tree.tokens, tokens_before, num_edits, tree.encoded_chars

    return map_rows(
        joined,
        update_trees,
        f"{TREE_SCHEMA}, tokens_before LONG, edits LONG, reencoded_chars LONG",
    )
