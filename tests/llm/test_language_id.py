import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from tests.builders import read_landed_rows
from tests.compare import rows_of, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, table
from wattledger.llm import jobs
from wattledger.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("the cat with the hat", "en"),
    ("that thing", "en"),
    ("der Bär ist müde", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, [*EXAMPLES, (None, "fr"), ("unlabelled", None)])
    )


def count_ngrams(text):
    padded = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    ngrams = (
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return Counter(gram for gram in ngrams if gram != " ")


def brute_force_posterior(text):
    counts = defaultdict(Counter)
    for example, lang in EXAMPLES:
        counts[lang] += count_ngrams(example)
    vocab = set().union(*counts.values())
    scores = {}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + 0.1 * len(vocab)
        log_probs = (
            math.log((lang_counts[g] + 0.1) / total)
            for g in count_ngrams(text).elements()
            if g in vocab
        )
        scores[lang] = math.exp(sum(log_probs) / 4) * sum(
            label == lang for _, label in EXAMPLES
        )
    return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


def test_scores_match_unhashed_naive_bayes_posteriors(spark, model):
    texts = ["hat", "MÜDE, 12 Bären", "ist the", "t", "日本語"]
    actual = collect_sorted_tuples(
        identify_languages(table(spark, DOCS_SCHEMA, enumerate(texts)), model)
    )
    for (_, lang, score, _), text in zip(actual, texts, strict=True):
        expected_lang, posterior = brute_force_posterior(text)
        assert (lang, score) == (expected_lang, pytest.approx(posterior, abs=1e-4))


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_german_text = "the cat " * 30_000 + "der Bär ist müde " * 60_000
    rows = [
        (1, mostly_german_text),
        (None, "the"),
        (None, "the"),
        (2, None),
        (3, ""),
        (4, "12 ²! \u0301"),
    ]
    docs = table(spark, DOCS_SCHEMA, rows)
    actual = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score > 0"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (2, 3, 4)]
    assert actual == [
        (None, "en", True),
        (None, "en", True),
        (1, "de", True),
        *undetermined,
    ]

    filtered_df = filter_by_language_confidence(docs, model)
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs.columns,
        [(None,), (None,), (1,)],
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = table(spark, DOCS_SCHEMA, [(1, "same")])
    for labels, expected in [("ba", (1, "a", 0.5)), ("", (1, "und", 0.0))]:
        model = fit_language_model(
            table(spark, LABELLED_SCHEMA, [("same", lang) for lang in labels])
        )
        assert collect_sorted_tuples(identify_languages(docs, model).drop("fit")) == [
            expected
        ]
    with pytest.raises(ValueError, match="No text has a language label"):
        filter_by_language_confidence(docs, model)


def test_held_out_accuracy_meets_threshold(spark, fleet_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_landed_rows(fleet_dir, "documents")
    }
    rows = rows_of(jobs.document_languages(spark, fleet_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels)
    assert {r["doc_id"] for r in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
