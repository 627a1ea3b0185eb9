"""Text deobfuscation with a noisy-channel model.

The channel model maps each character to candidate outputs: a letter for leetspeak, or a deletion
for separators and repeated characters. The candidates form a lattice. Viterbi decoding finds the
lowest-cost path under the channel model and a character language model fitted on the corpus.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from cabstand.llm.batches import (
    split_by_bytes,
    get_bytes_and_offsets,
    offsets,
    concat_ranges,
    find_run_starts,
)
from cabstand.llm.frames import limit_arrow_batch_size, select_texts

# Candidate letters for each leetspeak character or Cyrillic homoglyph.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "х": "x",
    "у": "y",
}
# Channel costs in nats.
_SUBSTITUTION_COST = 1.0
_SPACING_COST = 0.1
_STRETCH_COST = 1.0
_DOUBLING_COST = 8.0
# Deleting a space between short words costs more, because such spaces also occur in normal text.
_JOINING_COST = 4.0
# The model has one symbol for all digits and one for all punctuation, so keeping such a character
# adds the cost of identifying it within its class.
_WHICH_DIGIT_COST = math.log(10)
_WHICH_SIGN_COST = math.log(len(string.punctuation))
# The soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SEPARATORS = f" ._-*{_INVISIBLE_CHARS}"

# The model's alphabet: a word boundary, a to z, any digit and any other letter.
_BREAK, _DIGIT, _OTHER = 0, 27, 28
_ORDER, _BITS = 4, 5
_CONTEXT_MASK = (1 << _BITS * (_ORDER - 1)) - 1
_BYTE_TO_SYMBOL = np.full(256, _BREAK, np.int32)
_BYTE_TO_SYMBOL[list(string.ascii_letters.encode())] = np.tile(np.arange(1, 27), 2)
_BYTE_TO_SYMBOL[list(string.digits.encode())] = _DIGIT
_BYTE_TO_SYMBOL[0x80:] = _OTHER

_LETTERS = [letter for letter in map(chr, range(0x100)) if letter.islower()]
# Matches words that are clearly obfuscated.
_OBFUSCATED_PATTERN = "|".join(
    [
        rf"[{''.join(CHAR_SUBSTITUTIONS)}][a-z]",
        r"[a-z][0-9\p{Cyrillic}]",
        r"[a-z][$@]{1,2}\pP?$",
        r"^\pP*[\pL\pN]([._*-][\pL\pN]){2}",
        f"[{_INVISIBLE_CHARS}]",
        f"({'|'.join(2 * letter for letter in _LETTERS)}){{3}}",
        *(3 * letter for letter in _LETTERS),
    ]
)
_SINGLE_CHAR_PATTERN = r"^[\pL\pN@$!]\pP*$"
_MIN_SPACED_CHARS = 3
# Match ambiguous words and word fragments, which may be either normal spelling or obfuscation.
_PADDED_PATTERN = "|".join([r"\pL[._*-]+\pL", *(2 * letter for letter in _LETTERS)])
_FRAGMENT_PATTERN = r"^\pP*\pL{1,3}\pP*$"


def fit_language_model(documents_df: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all documents and return negative log probabilities in nats.

    Orders are interpolated with Witten-Bell smoothing. The table always has 2 ** 20 entries.
    """
    table_size = 1 << _BITS * _ORDER

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(table_size, np.int64)
        for batch in split_by_bytes(batches, "text"):
            totals += np.bincount(
                _ngram_indices(get_bytes_and_offsets(batch["text"])[0]),
                minlength=table_size,
            )
        observed = np.flatnonzero(totals)
        yield pa.record_batch({"gram": observed, "n": totals[observed]})

    terminated_df = limit_arrow_batch_size(select_texts(documents_df)).select(
        concat("text", lit(" ")).alias("text")
    )
    table = (
        terminated_df.mapInArrow(count_ngrams, "gram long, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(table_size)
    counts[table[0].to_numpy()] = table[1].to_numpy()
    counts = counts.reshape([1 << _BITS] * _ORDER)

    probs = np.array(1 / (1 << _BITS))
    for num_dropped_axes in reversed(range(_ORDER)):
        order_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_successors = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_successors * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return -np.log(probs).astype(np.float32).ravel()


def restore(documents_df: DataFrame, language_model: np.ndarray) -> DataFrame:
    """Return each row's `doc_id` and deobfuscated `text`, lowercased with whitespace collapsed."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ViterbiDecoder(language_model)
        for batch in split_by_bytes(batches, "text"):
            text = decoder.restore(batch["text"]).joined(len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    return limit_arrow_batch_size(select_texts(documents_df)).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in text order, each with a row index and a vocabulary code."""

    vocabulary: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    def joined(self, num_rows: int) -> pa.Array:
        """Join the words back into `num_rows` space-separated texts."""
        bounds = np.searchsorted(self.rows, np.arange(num_rows + 1)).astype(np.int32)
        words = pa.ListArray.from_arrays(bounds, self.vocabulary.take(self.codes))
        return pc.binary_join(words, " ")


class ViterbiDecoder:
    """Viterbi decoder backed by a cost table from `fit_language_model`."""

    def __init__(self, language_model: np.ndarray):
        self._cost = memoryview(language_model)
        self._remembered = lru_cache(maxsize=1 << 16)(self.decode)

    def restore(self, text: pa.Array) -> EncodedWords:
        """Decode obfuscated or padded words, and runs of single characters or word fragments."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(text.cast(pa.string()))
        )
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        rows = pc.list_parent_indices(tokens).to_numpy()
        is_obfuscated = pc.match_substring_regex(vocabulary, _OBFUSCATED_PATTERN)
        restored = pc.replace_with_mask(
            vocabulary, is_obfuscated, self._all(vocabulary.filter(is_obfuscated))
        )
        is_padded = pc.and_not(
            pc.match_substring_regex(vocabulary, _PADDED_PATTERN), is_obfuscated
        )
        restored = pc.replace_with_mask(
            restored, is_padded, self.close_up(vocabulary.filter(is_padded))
        )

        is_single_char = pc.match_substring_regex(vocabulary, _SINGLE_CHAR_PATTERN)
        words = _decode_runs(
            EncodedWords(restored, rows, codes),
            is_single_char,
            _MIN_SPACED_CHARS,
            self._all,
        )
        is_fragment = pc.match_substring_regex(words.vocabulary, _FRAGMENT_PATTERN)
        return _decode_runs(words, is_fragment, 2, self.close_up)

    def close_up(self, spans: pa.Array) -> pa.Array:
        """Decode each span, allowing only deletions of separators and doubled letters.

        Such spans are common in normal text, so each Viterbi step is vectorized across all of them.
        """
        terminated = pc.binary_join_element_wise(spans, "", " ")
        bounds = offsets(pc.utf8_length(terminated).to_numpy())
        code_points = np.frombuffer(
            "".join(terminated.to_pylist()).encode("utf-32-le"), "<u4"
        )
        symbols = _BYTE_TO_SYMBOL[np.minimum(code_points, 0xFF)]
        is_doubled = (
            (code_points == np.roll(code_points, 1))
            & (symbols != _BREAK)
            & (symbols != _DIGIT)
        )
        deletion_cost = np.where(is_doubled, _DOUBLING_COST, np.inf)
        deletion_cost[np.isin(code_points, list(map(ord, _SEPARATORS)))] = _SPACING_COST
        deletion_cost[code_points == ord(" ")] = _JOINING_COST
        is_end = np.zeros(len(code_points), bool)
        is_end[bounds[1:] - 1] = True
        deletion_cost[is_end] = np.inf

        positions, steps = bounds[:-1], []
        context, cost = np.zeros_like(positions), np.zeros(len(positions))
        active = np.arange(len(positions))
        while len(positions):
            ngram = context << _BITS | symbols[positions]
            deletable = np.flatnonzero(deletion_cost[positions] < np.inf)
            emit_cost = cost + np.asarray(self._cost)[ngram] * (ngram != 0)
            cost = np.append(
                emit_cost, cost[deletable] + deletion_cost[positions[deletable]]
            )
            context = np.append(
                (ngram & _CONTEXT_MASK) * (symbols[positions] != _BREAK),
                context[deletable],
            )
            positions, backpointers = np.append(
                positions, positions[deletable]
            ), np.append(active, active[deletable])
            state = positions << 32 | context
            order = np.lexsort((cost, state))
            best = order[find_run_starts(state[order])]
            steps.append((positions[best], backpointers[best], best < len(emit_cost)))
            active = np.flatnonzero(~is_end[positions[best]])
            positions, context, cost = (
                values[best[active]] for values in (positions + 1, context, cost)
            )

        keep_mask = np.zeros(len(code_points), bool)
        paths = np.zeros(0, np.int64)
        for positions, backpointers, was_emitted in reversed(steps):
            paths = np.append(paths, np.flatnonzero(is_end[positions]))
            keep_mask[positions[paths]], paths = was_emitted[paths], backpointers[paths]
        lines = (
            np.where(is_end, ord("\n"), code_points)[keep_mask]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return pa.array(lines.split("\n")[:-1], pa.string())

    def decode(self, text: str) -> str:
        """Return the lowest-cost decoding of a span of lowercase text."""
        paths: dict[int, tuple[float, tuple]] = {_BREAK: (0.0, ())}
        for candidates in (*build_lattice(text), [(" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for char, channel_cost in candidates:
                for context, (path_cost, backpointer) in paths.items():
                    context, cost = self.step(context, char)
                    cost += path_cost + channel_cost
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (char, backpointer)
            paths = next_paths
        chars, (_, backpointer) = [], paths[_BREAK][1]
        while backpointer:
            char, backpointer = backpointer
            chars.append(char)
        return "".join(reversed(chars))

    def step(self, context: int, char: str) -> tuple[int, float]:
        """Return the next n-gram context and the cost of emitting `char`, which may be empty."""
        if not char:
            return context, 0.0
        symbol = _BYTE_TO_SYMBOL.item(min(ord(char), 0xFF))
        ngram = context << _BITS | symbol
        return (ngram & _CONTEXT_MASK if symbol else _BREAK), (
            self._cost[ngram] if ngram else 0.0
        )

    def _all(self, spans: pa.Array) -> pa.Array:
        return pa.array(map(self._remembered, spans.to_pylist()), pa.string())


def _decode_runs(
    words: EncodedWords,
    is_candidate: pa.Array,
    min_length: int,
    decode: Callable[[pa.Array], pa.Array],
) -> EncodedWords:
    """Replace each run of at least `min_length` candidate words with a single decoded entry."""
    rows, codes = words.rows, words.codes.copy()
    positions = np.flatnonzero(np.asarray(is_candidate)[codes])
    run_starts = find_run_starts(
        positions + rows[positions] - np.arange(len(positions))
    )
    lengths = np.diff(run_starts, append=len(positions))
    starts, lengths = (
        values[lengths >= min_length] for values in (positions[run_starts], lengths)
    )
    tokens = words.vocabulary.take(codes[concat_ranges(starts, lengths)])
    tokens_by_run = pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), tokens)
    encoded_runs = pc.binary_join(tokens_by_run, " ").dictionary_encode()
    codes[starts] = len(words.vocabulary) + encoded_runs.indices.to_numpy()
    merged_positions = concat_ranges(starts + 1, lengths - 1)
    vocabulary = pa.concat_arrays([words.vocabulary, decode(encoded_runs.dictionary)])
    return EncodedWords(
        vocabulary,
        np.delete(rows, merged_positions),
        np.delete(codes, merged_positions),
    )


def build_lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate outputs and their channel costs for each character."""
    runs = [(char, sum(1 for _ in run)) for char, run in groupby(text)]
    # Treat a double letter as normal spelling unless most letters are doubled.
    is_mostly_repeated = 2 * sum(length > 1 for _, length in runs) > len(runs)
    for char, length in runs:
        candidates = [
            (letter, _SUBSTITUTION_COST) for letter in CHAR_SUBSTITUTIONS.get(char, "")
        ]
        if char in _SEPARATORS:
            candidates.append(("", _SPACING_COST))
        if char not in _INVISIBLE_CHARS:
            literal_cost = _WHICH_DIGIT_COST if char.isdigit() else _WHICH_SIGN_COST
            candidates.append((char, 0.0 if char.isalpha() else literal_cost))
        yield candidates
        deletion = "", (
            _STRETCH_COST if length > 2 or is_mostly_repeated else _DOUBLING_COST
        )
        yield from repeat([*candidates, deletion], length - 1)


def _ngram_indices(data: np.ndarray) -> np.ndarray:
    """Return the model index of each n-gram in UTF-8 text, resetting context at word boundaries."""
    symbols = _BYTE_TO_SYMBOL[data[data & 0xC0 != 0x80]]
    ngrams = symbols.copy()
    in_word = symbols[:-1] != _BREAK
    for _ in range(_ORDER - 1):
        ngrams[1:] = ngrams[:-1] * in_word << _BITS | symbols[1:]
    return ngrams[ngrams != 0]
