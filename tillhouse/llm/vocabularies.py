"""Pretrained tokenizers, read from file once and initialized once per Python worker."""

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.sources.files import Folder

MAX_VOCABULARY_CHARS = 64 << 20

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LONG_WHITESPACE_CHARS = 1000
LONG_WHITESPACE = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_WHITESPACE_CHARS},}}"
)

SENTENCE_END = re.compile(r"[.!?](?=\s)|\n", re.ASCII)
MAX_CACHED_BYTES = 16 << 20
MAX_CACHED_CHUNKS = 128
BYTES_PER_ENCODE_BATCH = 2 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` directory."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so executors don't need access to the file itself."""
    folder, name = os.path.split(path)
    text = Folder(spark, folder or ".").read_text(name)
    if len(text) > MAX_VOCABULARY_CHARS:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(text)


@lru_cache(maxsize=2)
def byte_tokenizer(ranks: str) -> "ByteTokenizer":
    """Return a cached tokenizer built from the contents of a ``.tiktoken`` rank file."""
    return ByteTokenizer(
        {
            b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
    )


@lru_cache(maxsize=1)
def sentence_tokenizer(definition: str) -> "SentenceTokenizer":
    """Return a cached tokenizer built from a ``tokenizers`` JSON definition, reusing this worker's word cache."""
    return SentenceTokenizer(Tokenizer.from_str(definition))


class ByteTokenizer:
    """A lossless byte-level BPE tokenizer. Encoding never produces ``end_id``, the first id after the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = self.encoding.n_vocab
        self._memory = _WordCache(
            lambda word: self.encode(word.decode(errors="replace"))
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        if len(text) < LONG_WHITESPACE_CHARS:
            return self.encoding.encode_ordinary(text)
        # The regex overflows on a very long whitespace run unless it is at the end of the text. The run's last
        # character starts a new pre-token, so it is safe to split there.
        splits = [
            0,
            *(
                run.end() - 1
                for run in LONG_WHITESPACE.finditer(text)
                if run.end() < len(text)
            ),
            len(text),
        ]
        return [
            token
            for start, end in pairwise(splits)
            for token in self.encoding.encode_ordinary(text[start:end])
        ]

    def encode_batch(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode UTF-8 texts using the word cache, which is faster than calling ``encode``.

        A pre-token always starts at whitespace after visible ASCII, and at a period or comma after a lowercase letter.
        """
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        before = data[:-1]
        after = data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (
            ((after == ord(" ")) | (after == ord("\n")))
            & (before > ord(" "))
            & (before <= ord("~"))
        )
        is_split[1:-1] |= (
            ((after == ord(".")) | (after == ord(",")))
            & (before >= ord("a"))
            & (before <= ord("z"))
        )
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(joined)],
        )
        return self._memory.encode(words, np.searchsorted(splits, text_starts[1:-1]))

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        return len(self.encode(text))


class SentenceTokenizer:
    """A tokenizer that returns token ids along with the token offsets of sentence and line boundaries.

    A tokenizer that ignores case and whitespace encodes each word independently of context, so ids are cached per
    word, which is several times faster. Other tokenizers fall back to encoding the full text.
    """

    _PROBE = "It's A  test,\tOf 42 unknowable Words.\nCafé größer... or (not)?".encode()
    # Combining accents (which start with these bytes) and added tokens can be case-sensitive.
    _NEEDS_CASE = (b"\xcc", b"\xcd")
    _AFTER_LETTER = [
        (re.compile(rb"%b(?<=[a-z].)" % re.escape(punct)), b" " + punct)
        for punct in (b".", b",")
    ]
    # A word made only of these letters is already a single pre-token and can be passed directly to the model.
    _LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûü"
    _LINE_BREAK = b"\xff"  # This byte never occurs in UTF-8.
    _END = 0xFFFFFFFF

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._memory = _WordCache(self._word_ids)
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda letter: []
        )
        self._spelling = {
            ord(letter): "".join(piece for piece, _ in pre_tokenize(letter))
            for letter in self._LETTERS
        }
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._reads_by_word = np.array_equal(
            next(self._by_word([self._PROBE]))[0], self._whole(self._PROBE)[0]
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each UTF-8 text, yield its token ids as uint32 and the token offset of each sentence end."""
        return self._by_word(texts) if self._reads_by_word else map(self._whole, texts)

    def _whole(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        decoded = text.decode(errors="replace")
        encoded = self._tokenizer.encode(decoded, add_special_tokens=False)
        ends = [match.end() for match in SENTENCE_END.finditer(decoded)]
        return np.array(encoded.ids, np.uint32), np.searchsorted(
            [start for start, _ in encoded.offsets], ends
        )

    def _by_word(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = pc.ascii_split_whitespace(
            pa.array(map(self._simplified, texts), pa.binary()).view(pa.string())
        )
        for ids in self._memory.encode(
            words.flatten().view(pa.binary()), words.offsets.to_numpy()[1:-1]
        ):
            is_end = ids == self._END
            ends = np.flatnonzero(is_end)
            yield ids[~is_end], ends - np.arange(len(ends))

    def _simplified(self, text: bytes) -> bytes:
        """Normalize a text to fewer distinct words without changing its ids. Line breaks become sentinel words."""
        lowered = text.lower()
        if not any(
            substring in lowered for substring in (*self._NEEDS_CASE, *self._added)
        ):
            text = lowered
            for pattern, replacement in self._AFTER_LETTER:
                text = pattern.sub(replacement, text)
        return text.replace(b"\n", b" %b " % self._LINE_BREAK)

    def _word_ids(self, word_bytes: bytes) -> list[int]:
        """Return a word's token ids, followed by the ``_END`` sentinel if it ends a sentence or a line."""
        if word_bytes == self._LINE_BREAK:
            return [self._END]
        word = word_bytes.decode(errors="replace")
        if not word.strip(self._LETTERS):
            return [
                token.id
                for token in self._merge(
                    word if word.isascii() else word.translate(self._spelling)
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids + [
            self._END
        ] * (word[-1] in ".!?")


class _WordCache:
    """A size-bounded cache of token ids for words that encode independently of context. Entries are never evicted."""

    def __init__(self, encode_word: Callable[[bytes], Sequence[int]]):
        self._compute = encode_word
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(
        self, words: pa.BinaryArray, text_starts: np.ndarray
    ) -> list[np.ndarray]:
        """Return token ids per text, given a flat array of words and the start offset of each text after the first."""
        # Arrow's allocator would otherwise retain buffers from earlier batches, doubling the worker's memory usage.
        pa.default_memory_pool().release_unused()
        encoded = words.dictionary_encode()
        ids_by_word = self._look_up(encoded.dictionary).take(encoded.indices)
        return np.split(
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.to_numpy()[text_starts],
        )

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        match_idx = pc.index_in(self._known["word"], distinct_words)
        hit_idx = match_idx.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(match_idx.is_valid())
        miss_idx = np.delete(np.arange(len(distinct_words)), hit_idx)
        misses = distinct_words.take(miss_idx)
        new_ids = pa.array(
            map(self._compute, misses.to_numpy(zero_copy_only=False)),
            cached_ids.type,
            size=len(misses),
        )
        if self._known.nbytes + misses.nbytes + new_ids.nbytes <= MAX_CACHED_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": misses, "ids": new_ids})]
            )
            if self._known["word"].num_chunks > MAX_CACHED_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_idx, miss_idx))
        )
