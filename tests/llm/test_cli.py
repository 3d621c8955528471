"""Each corpus command, from Parquet to Parquet. The texts, the key and the chat are made up for the tests."""

from collections import Counter
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import index_by_key
from tests.llm.corpus import documents, generate_text, table
from tillhouse.llm.cli import main
from tillhouse.llm.vocabularies import resolve_tokenizer_path

RANKS_ARGS = "--ranks", resolve_tokenizer_path("byte_bpe_50k.tiktoken")
ROWS = [
    (1, "one two", "en", "a"),
    (2, "one  two", "en", "a"),
    (3, "One Two", "en", "a"),
    (4, "to a@b.org", "en", "b"),
]


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / str(i)) for i in count())


@pytest.fixture
def stored(paths):
    def write_parquet(df) -> str:
        df.write.parquet(path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, paths, stored):
    def run_command(*args: str, df=None):
        main(
            [
                *args,
                stored(documents(spark, ROWS) if df is None else df),
                output_path := next(paths),
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def saved(paths, stored):
    def run_command(*args: str, df) -> str:
        main([*args, stored(df), output_path := next(paths)])
        return output_path

    return run_command


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.collect())


def test_dedup_commands_drop_or_report_duplicates(run):
    assert ids(run("exact-dedup")) == Counter([1, 3, 4])
    assert index_by_key(run("near-dedup", "--report"), "doc_id", "component_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
    }


def test_saved_digest_index_supports_inserts_and_deletes(spark, run, saved, stored):
    docs = documents(spark, ROWS)
    index_path = saved("index-digests", df=docs.filter("doc_id IN (1, 3)"))
    index_path = saved(
        "index-digests", "--index", index_path, df=docs.filter("doc_id = 4")
    )
    index_path = saved(
        "forget-digests", "--index", index_path, df=docs.filter("doc_id = 3")
    )
    assert ids(
        run("drop-known", "--index", index_path, "--corpus", stored(docs))
    ) == Counter([3])


def test_drops_toxic_documents_using_labels_or_saved_model(spark, run, saved, stored):
    docs = documents(
        spark,
        [(n, generate_text(n, 20) + "grok" * (n % 4 == 0), "en") for n in range(200)],
    )
    labels_path = stored(
        table(
            spark, [(n, int(n % 4 == 0)) for n in range(150)], "doc_id LONG, toxic INT"
        )
    )
    assert ids(run("toxicity", "--labels", labels_path, df=docs)) == Counter(
        n for n in range(200) if n % 4
    )
    model_path = saved("fit-toxicity", "--labels", labels_path, df=docs)
    assert ids(
        run("toxicity", "--model", model_path, df=docs.filter("doc_id > 195"))
    ) == Counter([197, 198, 199])


def test_surrogates_reads_key_from_file(run, tmp_path):
    (tmp_path / "key").write_text("made up for the tests\n")
    texts = index_by_key(
        run("surrogates", "--key-file", str(tmp_path / "key")), "doc_id", "text"
    )
    assert [doc_id for doc_id, text, *_ in ROWS if texts[doc_id] != text] == [4]


def test_mix_respects_source_weights(run):
    mixed_df = run("mix", "--weight", "a=1", "--weight", "b=1", "--share", "1.5")
    assert ids(mixed_df) == Counter([1, 2, 3, 4, 4, 4])


def test_apply_edits_updates_stored_token_counts(spark, run, stored):
    edits_df = table(
        spark,
        [(1, 1, 7, 0, " three")],
        "doc_id LONG, revision INT, start INT, deleted INT, inserted STRING",
    )
    edited_df = run(
        "apply-edits",
        *RANKS_ARGS,
        "--edits",
        stored(edits_df),
        df=run("count-tokens", *RANKS_ARGS),
    )
    assert edited_df.filter("edits > 0").select(
        "text", "tokens_before", "tokens"
    ).collect() == [("one two three", 2, 3)]


def test_packing_commands_respect_sequence_length(run):
    pieces = run(
        "pack",
        "--tokenizer",
        resolve_tokenizer_path("word_bpe_49k.json"),
        "--max-tokens",
        "3",
    ).collect()
    assert max(piece.sequence_length for piece in pieces) == 3
    assert {
        len(row.input_ids)
        for row in run("matrices", *RANKS_ARGS, "--width", "8").collect()
    } == {16}


def test_chat_formats_conversation(spark, run):
    schema = (
        "conv_id LONG, seq LONG, message_no LONG, kind STRING, role STRING, text STRING"
    )
    events_df = table(
        spark,
        [(1, 1, 1, "message", "user", "h"), (1, 2, 1, "delta", None, "i")],
        schema,
    )
    assert index_by_key(run("chat", df=events_df), "conv_id", "formatted") == {
        1: "[INST]hi[/INST]"
    }


def test_finds_nearest_neighbors(spark, run, saved, stored):
    vectors_df = table(
        spark,
        [(n, [float(n * n), 1.0]) for n in range(9)],
        "vec_id LONG, embedding ARRAY<DOUBLE>",
    )
    neighbors_df = run(
        "neighbors",
        "--queries",
        stored(vectors_df.filter("vec_id = 5")),
        "--count",
        "2",
        df=vectors_df,
    )
    assert index_by_key(neighbors_df, "rank", "vec_id") == {1: 4, 2: 6}
    index_path = saved("index-vectors", df=vectors_df)
    neighbors_df = run(
        "search",
        "--index",
        index_path,
        "--count",
        "2",
        df=vectors_df.filter("vec_id = 0"),
    )
    assert index_by_key(neighbors_df, "rank", "vec_id") == {1: 1, 2: 2}


def test_does_not_overwrite_existing_output(spark, stored):
    path = stored(documents(spark, ROWS))
    with pytest.raises(AnalysisException, match="already exists"):
        main(["count-tokens", *RANKS_ARGS, path, path])
    assert spark.read.parquet(path).count() == len(ROWS)
