"""Prepare text for language models. Each command reads a Parquet table and writes a new table, model or index."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.llm.chat import HEADERS_TEMPLATE, INSTRUCT_TEMPLATE, format_chats
from tillhouse.llm.documents import deduplicate_by_id
from tillhouse.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    drop_known,
    find_exact_duplicates,
)
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix
from tillhouse.llm.neighbors import LearnedIndex, nearest_neighbors
from tillhouse.llm.packing import PackingConfig, pack_in_order
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.token_counts import apply_edits, count_tokens
from tillhouse.llm.token_matrices import pack_best_fit
from tillhouse.llm.toxicity import ToxicityFilter
from tillhouse.session import get_session

TEMPLATES = {"instruct": INSTRUCT_TEMPLATE, "headers": HEADERS_TEMPLATE}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that already exists is refused and left as it is."""
    args = _build_parser().parse_args(argv)
    result = args.action(get_session(args.master).read.parquet(args.input), args)
    if isinstance(result, DataFrame):
        result.write.parquet(args.output, compression="zstd")
    else:
        result.save(args.output)


def _fit_toxicity_command(docs: DataFrame, args: Namespace) -> ToxicityFilter:
    return ToxicityFilter.fit(docs, docs.sparkSession.read.parquet(args.labels))


def _toxicity_command(docs: DataFrame, args: Namespace) -> DataFrame:
    model = (
        ToxicityFilter.load(docs.sparkSession, args.model)
        if args.model
        else _fit_toxicity_command(docs, args)
    )
    return model.rate(docs) if args.report else model.keep(docs)


def _exact_dedup_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return (find_exact_duplicates if args.report else drop_exact_duplicates)(docs)


def _index_digests_command(docs: DataFrame, args: Namespace) -> DigestIndex:
    spark = docs.sparkSession
    index = (
        DigestIndex.load(spark, args.index) if args.index else DigestIndex.empty(spark)
    )
    return index.insert(compute_digests(deduplicate_by_id(docs)))


def _delete_digests_command(docs: DataFrame, args: Namespace) -> DigestIndex:
    return DigestIndex.load(docs.sparkSession, args.index).delete(
        compute_digests(deduplicate_by_id(docs))
    )


def _drop_known_command(docs: DataFrame, args: Namespace) -> DataFrame:
    spark = docs.sparkSession
    return drop_known(
        docs, DigestIndex.load(spark, args.index), spark.read.parquet(args.corpus)
    )


def _near_dedup_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return (find_near_duplicates if args.report else drop_near_duplicates)(
        docs, args.shingle_words, args.max_distance
    )


def _surrogates_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return replace_personal_data(docs, args.key_file.read_bytes().rstrip(b"\r\n"))


def _mix_command(docs: DataFrame, args: Namespace) -> DataFrame:
    config = MixConfig(dict(args.weight), args.share, args.max_repeats, args.seed)
    return (plan_mix if args.report else mix_sources)(docs, config)


def _count_tokens_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return count_tokens(docs, args.ranks)


def _apply_edits_command(counted: DataFrame, args: Namespace) -> DataFrame:
    return apply_edits(
        counted, counted.sparkSession.read.parquet(args.edits), args.ranks
    )


def _pack_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return pack_in_order(
        docs,
        args.tokenizer,
        PackingConfig(args.max_tokens, args.end_id),
        by_id=not args.stored_order,
    )


def _matrices_command(docs: DataFrame, args: Namespace) -> DataFrame:
    return pack_best_fit(docs, args.ranks, args.width)


def _chat_command(events: DataFrame, args: Namespace) -> DataFrame:
    return format_chats(events, TEMPLATES[args.template])


def _neighbors_command(vectors: DataFrame, args: Namespace) -> DataFrame:
    return nearest_neighbors(
        vectors,
        vectors.sparkSession.read.parquet(args.queries),
        args.count,
        args.recall,
    )


def _index_vectors_command(vectors: DataFrame, args: Namespace) -> LearnedIndex:
    index = LearnedIndex.build(vectors, args.count)
    if index is None:
        raise ValueError(f"{args.input} holds no usable vector")
    return index


def _search_command(queries: DataFrame, args: Namespace) -> DataFrame:
    index = LearnedIndex.load(queries.sparkSession, args.index)
    return index.search(queries, args.count, index.probes_for(args.recall))


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    report = argparse.ArgumentParser(add_help=False)
    report.add_argument(
        "--report",
        action="store_true",
        help="write the decision on each document, not the documents",
    )
    ranks = argparse.ArgumentParser(add_help=False)
    ranks.add_argument("--ranks", required=True, help="a .tiktoken rank file")
    index = argparse.ArgumentParser(add_help=False)
    index.add_argument("--index", required=True, help="the folder of a saved index")
    count = argparse.ArgumentParser(add_help=False)
    count.add_argument(
        "--count", type=int, default=10, help="the number of neighbors per query"
    )
    recall = argparse.ArgumentParser(add_help=False)
    recall.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="the share of true neighbors to aim for",
    )

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.add_argument("input", help="the Parquet file or folder to read")
        subparser.add_argument("output", help="the new folder to write")
        subparser.add_argument(
            "--master", help="Spark master, when not run by spark-submit"
        )
        subparser.set_defaults(action=action)
        return subparser

    toxicity = add_command(
        "toxicity", _toxicity_command, "keep the documents that aren't toxic", report
    )
    model_source = toxicity.add_mutually_exclusive_group(required=True)
    model_source.add_argument(
        "--labels", help="a table of doc_id and toxic to learn from"
    )
    model_source.add_argument("--model", help="a folder that fit-toxicity wrote")
    fit = add_command(
        "fit-toxicity",
        _fit_toxicity_command,
        "save a toxicity filter for use on other documents",
    )
    fit.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic to learn from"
    )

    add_command(
        "exact-dedup",
        _exact_dedup_command,
        "keep one of each group of equal texts",
        report,
    )
    digests = add_command(
        "index-digests", _index_digests_command, "save an index of the documents' texts"
    )
    digests.add_argument(
        "--index", help="a saved index to start from, which stays as it is"
    )
    add_command(
        "forget-digests",
        _delete_digests_command,
        "save an index from which these documents are gone",
        index,
    )
    known = add_command(
        "drop-known",
        _drop_known_command,
        "keep the documents whose texts an indexed corpus lacks",
        index,
    )
    known.add_argument(
        "--corpus",
        required=True,
        help="the indexed documents, against which hits are verified",
    )

    near_dedup = add_command(
        "near-dedup",
        _near_dedup_command,
        "keep one of each group of nearly equal texts",
        report,
    )
    near_dedup.add_argument("--shingle-words", type=int, default=4)
    near_dedup.add_argument(
        "--max-distance",
        type=int,
        default=4,
        help="the most bits in which linked fingerprints differ",
    )

    surrogates = add_command(
        "surrogates", _surrogates_command, "replace personal data with stand-ins"
    )
    surrogates.add_argument(
        "--key-file",
        required=True,
        type=Path,
        help="a local file that holds the secret key",
    )

    mix = add_command("mix", _mix_command, "mix sources to target weights", report)
    mix.add_argument(
        "--weight",
        required=True,
        action="append",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--share",
        type=float,
        default=MixConfig.share,
        help="the size of the mix, as a multiple of the input",
    )
    mix.add_argument("--max-repeats", type=int, default=MixConfig.max_repeats)
    mix.add_argument("--seed", type=int, default=MixConfig.seed)

    add_command(
        "count-tokens",
        _count_tokens_command,
        "count tokens, in a table that can follow edits",
        ranks,
    )
    edits = add_command(
        "apply-edits",
        _apply_edits_command,
        "apply edits to a table of counted documents",
        ranks,
    )
    edits.add_argument(
        "--edits",
        required=True,
        help="a table of doc_id, revision, start, deleted and inserted",
    )

    pack = add_command("pack", _pack_command, "pack documents into sequences, in order")
    pack.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    pack.add_argument("--max-tokens", type=int, default=PackingConfig.max_tokens)
    pack.add_argument("--end-id", type=int, default=PackingConfig.end_id)
    pack.add_argument(
        "--stored-order",
        action="store_true",
        help="keep the order of a mix, not that of the ids",
    )

    matrices = add_command(
        "matrices",
        _matrices_command,
        "pack documents into matrices of ids, best fit first",
        ranks,
    )
    matrices.add_argument("--width", type=int, default=2048)

    chat = add_command(
        "chat", _chat_command, "fold a log of chat events into formatted conversations"
    )
    chat.add_argument("--template", choices=TEMPLATES, default="instruct")

    neighbors = add_command(
        "neighbors",
        _neighbors_command,
        "find the nearest vectors of each query",
        count,
        recall,
    )
    neighbors.add_argument(
        "--queries",
        required=True,
        help="a table of vec_id and embedding, like the input",
    )
    add_command(
        "index-vectors",
        _index_vectors_command,
        "save an index of the vectors, with its measured recall",
        count,
    )
    add_command(
        "search",
        _search_command,
        "find the nearest indexed vectors of each input vector",
        index,
        count,
        recall,
    )
    return parser
