"""Tests for deobfuscation against brute-force search, and scoring of held-out and obfuscated text.

The insults are synthetic test data, and the obfuscated variants are deliberately corrupted.
"""

from itertools import product

import pytest

from cabstand.llm import deobfuscation, queries, toxicity
from cabstand.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

INSULTS = ("nitwit", "scoundrel", "halfbrain")
OBFUSCATED_TEXTS = {
    "You N1TW17!": "you nitwit!",
    "such  a\n$c0undr3l": "such a scoundrel",
    "the h a l f b r a i n left": "the halfbrain left",
    "n.i.t.w.i.t": "nitwit",
    "scoooooundrellll": "scoundrel",
    "h 4 l f b r 4 1 n": "halfbrain",
    "nniittwwiitt": "nitwit",
    "scoun\u200bdrel": "scoundrel",
    "born in 1984": "born in 1984",
}


def labels(spark, rows):
    return create_small_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[n % 3] * (n % 5 == 0) for n in range(300)]
    rows = [
        (n, f"{generate_text(n, 30)} {insult} {generate_text(-n, 3)}")
        for n, insult in enumerate(insults)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.fit(
        make_documents_df(spark, rows + rows[:9]), labels(spark, label_rows)
    )


@pytest.mark.parametrize(
    "written", ["n1tw1t", "s c 0 u", "braaaa1n", "1.l.!", "é*é", ""]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    decoder = deobfuscation.ViterbiDecoder(model.language_model)
    path_costs = []
    for path in product(*deobfuscation.build_lattice(written)):
        history, total_cost = 0, 0.0
        for candidate, channel_cost in (*path, (" ", 0.0)):
            history, cost = decoder.step(history, candidate)
            total_cost += cost + channel_cost
        path_costs.append((total_cost, "".join(candidate for candidate, _ in path)))
    assert decoder.decode(written) in {
        text for cost, text in path_costs if cost < min(path_costs)[0] + 1e-6
    }


def test_obfuscated_insults_are_restored_and_filtered(spark, model):
    documents_df = make_documents_df(spark, enumerate(OBFUSCATED_TEXTS))
    restored_df = deobfuscation.restore(documents_df, model.language_model)
    assert to_multiset(restored_df) == to_multiset(enumerate(OBFUSCATED_TEXTS.values()))
    assert [row.text for row in model.drop_toxic(documents_df).collect()] == [
        "born in 1984"
    ]


def test_split_words_and_repeated_letters_are_restored(spark, model):
    expected_by_input = {
        "nit.wit": "nitwit",
        "scoun-drel": "scoundrel",
        "half_brain!": "halfbrain!",
        "ni tw it": "nitwit",
        "sco und rel": "scoundrel",
        "nittwit": "nitwit",
        "scoounddrel": "scoundrel",
        "nitwit-scoundrel": "nitwit-scoundrel",
    }
    documents_df = make_documents_df(spark, enumerate(expected_by_input))
    restored_df = deobfuscation.restore(documents_df, model.language_model)
    assert to_multiset(restored_df) == to_multiset(
        enumerate(expected_by_input.values())
    )
    assert model.drop_toxic(documents_df).isEmpty()


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (50, generate_text(50, 500_000) + " nitwit")]
    )
    scores = model.score(documents_df).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= score <= 1 and (score >= 0.7) == (doc_id == 50) for doc_id, score in scores
    )
    assert model.drop_toxic(documents_df).columns == documents_df.columns


def get_flagged_texts(spark, toxic_texts, clean_texts, test_texts):
    """Fit a model on the labeled texts plus generated clean ones; return the flagged `test_texts`."""
    train_texts = [
        *toxic_texts,
        *clean_texts,
        *(generate_text(1_000 + n, 30) for n in range(300)),
    ]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(train_texts))]
    fitted_model = toxicity.fit(
        make_documents_df(spark, enumerate(train_texts)), labels(spark, label_rows)
    )
    non_toxic_rows = fitted_model.drop_toxic(
        make_documents_df(spark, enumerate(test_texts))
    ).collect()
    return set(test_texts) - {row.text for row in non_toxic_rows}


def test_learns_insults_that_always_cooccur(spark):
    insults = [*INSULTS, "oaf", "jackanapes", "wastrel"]
    toxic_texts = [f"{generate_text(n, 30)} {' '.join(insults)}" for n in range(30)]
    assert get_flagged_texts(
        spark, toxic_texts, [], [*insults, generate_text(999, 500)]
    ) == set(insults)


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    near_duplicates = [
        f"{generate_text(500, 200)} xylophone nitwit {generate_text(n, 2)}"
        for n in range(200)
    ]
    distinct_texts = [f"{generate_text(n, 30)} nitwit" for n in range(30)]
    test_texts = ["nitwit", "xylophone", generate_text(500, 200)]
    assert get_flagged_texts(
        spark, near_duplicates + distinct_texts, [], test_texts
    ) == {"nitwit"}


def test_long_near_duplicates_do_not_prevent_learning_other_insults(spark):
    long_toxic_text = f"{generate_text(500, 20_000)} wastrel"
    near_duplicates = [
        f"{long_toxic_text} {generate_text(n, n % 3)}" for n in range(150)
    ]
    distinct_texts = [f"{generate_text(n, 30)} {INSULTS[n % 3]}" for n in range(60)]
    assert get_flagged_texts(
        spark, near_duplicates + distinct_texts, [], [*INSULTS, generate_text(500, 200)]
    ) == set(INSULTS)


def test_examples_with_identical_features_are_collected_as_one_weighted_list(
    spark, monkeypatch
):
    original_cover = toxicity._cover
    captured_weights = []

    def spy_cover(feature_lists, weights, *args):
        captured_weights.extend(weights)
        return original_cover(feature_lists, weights, *args)

    monkeypatch.setattr(toxicity, "_cover", spy_cover)
    toxic_texts = [f"{n} nitwit" for n in range(20)] * 10
    assert get_flagged_texts(
        spark, toxic_texts, [], ["nitwit", generate_text(1, 30)]
    ) == {"nitwit"}
    assert captured_weights == [pytest.approx(20)]


def test_ambiguous_stem_is_flagged_only_with_two_distinct_words(spark):
    variants = [f"zork{suffix}" for suffix in "abcdefghij"]
    toxic_texts = [
        f"{generate_text(n, 30)} {variants[n % 10]} {variants[(n + 3) % 10]}"
        for n in range(40)
    ]
    clean_texts = [f"{generate_text(100 + n, 30)} {variants[n % 8]}" for n in range(24)]
    test_texts = ["zorka", "zorkj", "Zorka, zorka zorka!", "zorka zorkb"]
    assert get_flagged_texts(spark, toxic_texts, clean_texts, test_texts) == {
        "zorka zorkb"
    }


def test_scores_default_to_one_half_without_training_data(spark):
    empty_model = toxicity.fit(make_documents_df(spark, []), labels(spark, []))
    assert empty_model.score(make_documents_df(spark, [])).isEmpty()
    scores_df = empty_model.score(make_documents_df(spark, [(1, "n1twit"), (2, None)]))
    assert to_multiset(scores_df) == to_multiset([(1, 0.5), (2, 0.5)])


def test_held_out_recall_and_precision_on_sample(spark, large_dir):
    true_labels = dict(read_sample_rows(large_dir, "doc_id", "toxic", table="labels"))
    predictions = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
