"""Tokenize whole documents using a `tokenizers` vocabulary file."""

import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cabstand.llm.batches import split_by_bytes, offsets, concat_ranges
from cabstand.llm.frames import limit_arrow_batch_size, select_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+")
_TRAILING_PUNCTUATION = ".,"
_PROBE_TEXT = f" It's  two\tWords,\r\n12 .. é\x0b'll\x0cend. {_LETTERS} camelCase "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def narrowest_id_type(tokenizer_path: str, end_id: int) -> np.dtype:
    """Return the smallest little-endian unsigned dtype that fits every token id."""
    ids = Tokenizer.from_file(tokenizer_path).get_vocab().values()
    return np.min_scalar_type(max(end_id, *ids)).newbyteorder("<")


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_type: np.dtype = TOKEN_ID_DTYPE,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids` (packed token ids ending in `end_id`).

    No other special token is added, so a null or empty text yields only `end_id`. The vocabulary
    is shipped to the executors with the job, so the file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in split_by_bytes(batches, "text", 4 << 20):
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype(id_type, copy=False)
            counts = np.diff(doc_offsets).astype(np.int64) + 1
            columns = [batch["doc_id"], counts, ids_to_binary_array(ids, counts)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    corpus = limit_arrow_batch_size(select_texts(documents))
    return corpus.mapInArrow(encode_batches, "doc_id long, n_tokens long, ids binary")


def ids_to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack flat `ids` into a binary array whose i-th value holds the next `counts[i]` ids."""
    buffers = [None, pa.py_buffer(offsets(counts) * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


class _Encoder:
    """Tokenizer wrapper with a fast path, enabled only if it gives the same ids on a probe text.

    If the tokenizer drops whitespace, lowercases and splits off punctuation, each distinct word
    can be encoded once and cached. Letter-only words can also skip normalisation and
    pre-tokenization, which cost several times more than the subword merges.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = [self._prepared(chr(code)) for code in range(0x100)]
        # Reserve the first cache entries for the empty string and the trailing punctuation.
        self._known_words = pa.array(["", *_TRAILING_PUNCTUATION])
        self._known_ids, self._known_lengths = _flatten(
            map(self._text_ids, ["", *_TRAILING_PUNCTUATION])
        )
        self._suits = self._by_words(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._suits:
            return self._by_words(texts.cast(pa.string()))
        ids, lengths = _flatten(map(self._text_ids, texts.to_pylist()))
        return ids, offsets(lengths)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        raw_words = word_lists.flatten().dictionary_encode()
        words, punct_indices = _normalize_words(raw_words.dictionary)
        indices = np.stack(
            [self._learn(words.dictionary)[words.indices], punct_indices], axis=1
        )
        starts = offsets(self._known_lengths)[indices]
        lengths = self._known_lengths[indices]
        flat_ids = self._known_ids[concat_ranges(starts.ravel(), lengths.ravel())]
        ids = pa.LargeListArray.from_arrays(offsets(lengths.ravel())[::2], flat_ids)
        ids = ids.take(raw_words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        # Evict the newest entries first, since frequent words are among the earliest seen.
        cached_words = self._known_words[:_WORD_CACHE_SIZE]
        lengths = self._known_lengths[:_WORD_CACHE_SIZE]
        positions = (
            pc.index_in(cached_words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids, new_lengths = _flatten(map(self._word_ids, np.asarray(new_words)))
        self._known_words = pa.concat_arrays([cached_words, new_words])
        self._known_ids = np.append(self._known_ids[: lengths.sum()], new_ids)
        self._known_lengths = np.append(lengths, new_lengths)
        return cache_indices

    def _word_ids(self, word: str) -> list[int]:
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))


def _normalize_words(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """ASCII-lowercase letter-only words and strip their trailing punctuation; keep others as is.

    Returns the dictionary-encoded words and the cache index of each stripped mark (0 if none).
    """
    is_plain = pc.match_substring_regex(
        words, f"^{_PLAIN_WORD_PATTERN.pattern}[{_TRAILING_PUNCTUATION}]?$"
    )
    normalized = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), words
    )
    punct_indices = sum(
        i * np.asarray(pc.ends_with(words, mark))
        for i, mark in enumerate(_TRAILING_PUNCTUATION, 1)
    )
    return normalized.dictionary_encode(), punct_indices * np.asarray(is_plain)


def _flatten(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return np.array(ids, np.uint32), np.array(lengths, np.int64)
