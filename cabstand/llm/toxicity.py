"""Score documents for toxicity after deobfuscating leetspeak, spacing and repetition.

One abusive word makes a text toxic regardless of its length, so the classifier is a noisy-OR over
cues: words and word stems of the deobfuscated text. A stem that also matches benign words can be
required to match two distinct words before it counts. Cues are learned from labelled examples by
weighted covering; there is no built-in word list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    xxhash64,
)

from cabstand.llm.batches import split_by_bytes, offsets, concat_ranges, find_run_starts
from cabstand.llm.deobfuscation import ViterbiDecoder, EncodedWords, fit_language_model
from cabstand.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    select_texts,
    text_or_empty,
)
from cabstand.llm.sketches import ShingleSketcher
from cabstand.operators.joins import join_aggregate

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 10)
# Tie-breaker between cues: shorter stems match benign words and longer ones miss inflections.
_PREFERRED_STEM_LENGTH = 7
# An example's weight is multiplied by this factor for each selected cue that covers it.
_EXPLAINED_THRESHOLD = 0.25
# A log-likelihood ratio that at most one in a million benign cues reaches.
_SIGNIFICANCE_THRESHOLD = math.log(1e6)
# Number of smallest shingle hashes per example used to estimate its duplicate count.
_DUPLICATE_PROBES = 15
# Sample weights are multiples of this, so sums are exact in any order and ties are preserved.
_WEIGHT_UNIT = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-cue toxicity probabilities and a background probability.

    Each cue has one probability for the first matching word and one for a second, distinct word.
    """

    language_model: np.ndarray
    cues: dict[str, tuple[float, float]]
    background: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for every row, based only on its text.

        Null and empty texts get the background probability. Duplicate rows get equal scores.
        Long texts are not truncated, extra columns are ignored, and empty input yields no rows.
        """
        corpus = limit_arrow_batch_size(select_texts(documents))
        return corpus.select("doc_id", self._score(col("text")).alias("score"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, keeping all columns."""
        return limit_arrow_batch_size(documents).filter(
            self._score(text_or_empty()) < threshold
        )

    def _score(self, text: Column) -> Column:
        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = ViterbiDecoder(self.language_model)
            cues = pa.array(self.cues, pa.string())
            log_clean_probs = np.log1p(-np.ravel(list(self.cues.values())))
            for column in columns:
                for batch in split_by_bytes(
                    [pa.record_batch({"text": column})], "text"
                ):
                    rows, features, _ = _extract_features(
                        decoder.restore(batch["text"]), cues
                    )
                    clean_prob = np.exp(
                        np.bincount(rows, log_clean_probs[features], len(batch))
                    )
                    yield pa.array(1 - (1 - self.background) * clean_prob)

        return toxicity(text)


def fit(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the language model on all documents and the cues on `labels` (`doc_id`, `toxic`).

    The classifier is fitted on at most `max_examples` labelled ids, sampled by hash, and considers
    all their cues. Null labels and ids are ignored, an id with several labels is toxic if any is
    true, and an id with several texts yields one example. Exact and near duplicates with the same
    label share the weight of one example. With no examples, every score is 0.5.
    """
    language_model = fit_language_model(documents)
    examples = _with_sample_weights(
        materialize(
            _build_training_examples(documents, labels, max_examples), "examples"
        )
    )
    totals = dict(examples.groupBy("toxic").sum("share").collect())
    toxic_total = totals.get(True, 0.0)
    clean_total = totals.get(False, 0.0)
    base_rate = (toxic_total + 0.5) / (toxic_total + clean_total + 1)
    # Bayesian information criterion (BIC) penalty for one additional parameter.
    penalty = math.log(toxic_total + clean_total + 1) / 2

    candidates = _find_candidate_cues(
        examples, language_model, base_rate, penalty
    ).toArrow()
    names = candidates["cue"].combine_chunks().cast(pa.string())
    clean_support = np.stack(
        [candidates["clean"], candidates["clean_twice"]], axis=1
    ).ravel()
    feature_lists = _aggregate_feature_lists(
        examples.filter("toxic"), language_model, names
    ).toArrow()
    features = feature_lists["signs"].combine_chunks()
    weights = feature_lists["share"].to_numpy()
    probs, uncovered_weight = _cover(
        features, weights, names.to_pylist(), clean_support, base_rate, penalty
    )
    probs_by_cue = zip(names.to_pylist(), probs.reshape(-1, 2).tolist())
    cues = {
        name: tuple(cue_probs) for name, cue_probs in probs_by_cue if any(cue_probs)
    }
    background = min(0.5, (uncovered_weight + 0.5) / (toxic_total + clean_total + 1))
    return ToxicityModel(language_model, cues, background)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sample = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = select_texts(documents).join(broadcast(sample), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight `share`, the inverse of each example's estimated duplicate count.

    Duplicates are examples that have the same label and most probe hashes in common.
    """
    min_hashes = F.slice(
        ShingleSketcher(scale=1).sketch(col("text")), 1, _DUPLICATE_PROBES
    )
    probes = examples.select("doc_id", "toxic", explode(min_hashes).alias("hash"))
    probes = materialize(
        probes.select("doc_id", xxhash64("toxic", "hash").alias("probe")), "probes"
    )
    duplicate_counts = (
        join_aggregate(probes, probes.groupBy("probe").count(), "probe")
        .groupBy("doc_id")
        .agg(expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY count)").alias("copies"))
    )
    weight = ceil(1 / _WEIGHT_UNIT / col("copies")) * _WEIGHT_UNIT
    return materialize(
        examples.join(
            duplicate_counts.select("doc_id", weight.alias("share")), "doc_id"
        ),
        "weighted",
    )


def _find_candidate_cues(
    examples: DataFrame, language_model: np.ndarray, base_rate: float, price: float
) -> DataFrame:
    """Return every `cue` that `_cover` could select, with weighted counts, in tie-break order."""
    count_cols = ("clean", "toxic", "clean_twice", "toxic_twice")
    schema = ", ".join(["cue string", *(f"{name} double" for name in count_cols)])

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ViterbiDecoder(language_model)
        for batch in split_by_bytes(batches, "text"):
            rows, features, cues = _extract_features(decoder.restore(batch["text"]))
            is_toxic, weights = (
                np.asarray(batch[name])[rows] for name in ("toxic", "share")
            )
            counts = np.bincount(
                2 * features + is_toxic, weights, 4 * len(cues)
            ).astype(float)
            yield pa.record_batch(
                [cues, *counts.reshape(-1, 4).T], ["cue", *count_cols]
            )

    def filter_by_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[name] for name in count_cols])
            _, gain = _score_features(counts[1::2], counts[::2], base_rate)
            yield batch.filter(gain.max(axis=0) > price)

    margin = expr("greatest(toxic - clean, toxic_twice - clean_twice)")
    return (
        examples.mapInArrow(count_cues, schema)
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("toxic > 0")
        .mapInArrow(filter_by_gain, schema)
        .orderBy(-margin, F.abs(F.length("cue") - _PREFERRED_STEM_LENGTH), "cue")
    )


def _aggregate_feature_lists(
    examples: DataFrame, language_model: np.ndarray, cues: pa.Array
) -> DataFrame:
    """Group examples by their feature ids for `cues` (`signs`) and sum their weights (`share`)."""

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ViterbiDecoder(language_model)
        for batch in split_by_bytes(batches, "text"):
            rows, features, _ = _extract_features(decoder.restore(batch["text"]), cues)
            row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            feature_lists = pa.ListArray.from_arrays(row_offsets, features)
            yield pa.record_batch({"signs": feature_lists, "share": batch["share"]})

    features_df = examples.mapInArrow(list_features, "signs array<long>, share double")
    return (
        features_df.groupBy("signs").agg(F.sum("share").alias("share")).orderBy("signs")
    )


def _extract_features(
    words: EncodedWords, cues: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (row, feature id) pairs sorted by row, along with the cues.

    A cue is a whole word followed by a space, or a word prefix. `cues` defaults to all that occur.
    The cue at index n yields feature 2n, and also 2n + 1 if it matches several distinct words in
    the row.
    """
    parts = pc.split_pattern(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", " "), " "
    )
    non_empty = pc.not_equal(parts.flatten(), "")
    terms = parts.flatten().filter(non_empty).dictionary_encode()
    whole_words = pc.binary_join_element_wise(terms.dictionary, "", " ")
    forms = [whole_words]
    form_term_ids = [np.arange(len(whole_words))]
    length = pc.utf8_length(whole_words)
    stems = None if cues is None else cues.filter(pc.invert(pc.ends_with(cues, " ")))
    for stem_len in (
        _STEM_LENGTHS if stems is None else pc.unique(pc.utf8_length(stems)).to_pylist()
    ):
        is_longer = pc.greater(length, stem_len)
        forms.append(
            pc.utf8_slice_codeunits(whole_words.filter(is_longer), 0, stem_len)
        )
        form_term_ids.append(np.flatnonzero(is_longer))
    forms = pa.concat_arrays(forms)
    form_term_ids = np.concatenate(form_term_ids)
    cues = pc.unique(forms) if cues is None else cues
    cue_ids = pc.index_in(forms, value_set=cues).fill_null(-1).to_numpy()
    form_term_ids, cue_ids = _distinct_pairs(
        form_term_ids[cue_ids >= 0], cue_ids[cue_ids >= 0]
    )

    vocab_ids = pc.list_parent_indices(parts).filter(non_empty)
    term_ids = terms.indices.to_numpy()
    has_cue = np.isin(term_ids, form_term_ids)
    rows, term_ids = _join_items_by_key(
        words.rows, words.codes, vocab_ids.to_numpy()[has_cue], term_ids[has_cue]
    )
    rows, cue_ids = _join_items_by_key(rows, term_ids, form_term_ids, cue_ids)
    pairs = np.sort(rows << 32 | 2 * cue_ids)
    pairs[1:] += pairs[1:] == pairs[:-1]
    return *np.divmod(pairs[find_run_starts(pairs)], 1 << 32), cues


def _join_items_by_key(
    rows: np.ndarray, keys: np.ndarray, item_keys: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join distinct (row, key) pairs to `items`. `item_keys` must be sorted ascending."""
    counts = np.bincount(item_keys, minlength=keys.max(initial=0) + 1)
    has_match = counts[keys] > 0
    rows, keys = _distinct_pairs(rows[has_match], keys[has_match])
    return (
        np.repeat(rows, counts[keys]),
        items[concat_ranges(offsets(counts)[keys], counts[keys])],
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _score_features(
    support: np.ndarray, in_clean: np.ndarray, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's toxicity probability and log-likelihood ratio.

    `support` and `in_clean` are the weighted counts in toxic and clean examples, respectively.
    """
    prob = (support + base_rate / 2) / (support + in_clean + 0.5)
    gain = support * np.log(prob / base_rate)
    gain += in_clean * np.log((1 - prob) / (1 - base_rate))
    gain[prob <= 0.5] = 0
    return prob, gain


def _cover(
    held: pa.ListArray,
    shares: np.ndarray,
    names: list[str],
    in_clean: np.ndarray,
    base_rate: float,
    price: float,
) -> tuple[np.ndarray, float]:
    """Select features by greedy weighted covering of the toxic examples.

    `held` lists each example's feature ids, `shares` holds the sample weights, and `price` is the
    penalty per feature.

    Each iteration selects the feature with the highest likelihood ratio and downweights the
    examples it covers, which suppresses incidental words. That would also miss an insult that only
    co-occurs with others, so a second pass without downweighting selects the features that are
    statistically significant in toxic examples.

    Returns each feature's probability (0 if not selected) and the total uncovered example weight.
    """
    rows = pc.list_parent_indices(held).to_numpy()
    features = held.flatten().to_numpy()
    selected_probs = np.zeros(len(in_clean))
    uncovered = np.ones(len(held), bool)
    for min_gain, discount in (
        (price, _EXPLAINED_THRESHOLD),
        (price + _SIGNIFICANCE_THRESHOLD, 1.0),
    ):
        weights = shares.copy()
        active = np.arange(len(features))
        redundant = np.zeros(len(features), bool)
        while len(active):
            support = np.bincount(
                features[active], weights[rows[active]], len(in_clean)
            )
            prob, gain = _score_features(support, in_clean, base_rate)
            best = int(gain.argmax())
            if gain[best] <= min_gain:
                break
            selected_probs[best] = prob[best]
            covered = np.isin(np.arange(len(held)), rows[features == best])
            weights[covered] *= discount
            uncovered &= ~covered
            # Other stems of the same word add no evidence in the covered examples.
            same_stem = np.array(
                [name.startswith(names[best // 2][: len(name)]) for name in names]
            )
            redundant |= same_stem[features // 2] & covered[rows]
            active = active[(gain[features[active]] > min_gain) & ~redundant[active]]
        rows = rows[~redundant]
        features = features[~redundant]
    return selected_probs, float(shares[uncovered].sum())
