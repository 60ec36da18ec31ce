from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, table
from wattledger.llm.gram_index import GramDictionary, GramOptions, build_dictionary
from wattledger.llm.spelling import find_spelling_variants, extract_words

ALPHABET = "abé$"


def generate_single_edits(word):
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    edits = {
        head + letter + tail[skipped:]
        for head, tail in splits
        for letter in ["", *ALPHABET]
        for skipped in (0, 1)
    }
    return edits - {word}


def brute_force_corrections(counts):
    neighbors = {word: generate_single_edits(word) & counts.keys() for word in counts}
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    corrections = {
        word: correction
        for word, correction in top_neighbor.items()
        if counts[correction] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, n, len(neighbors[word]), counts.get(correction)


def make_occurrences_df(spark, counts):
    counts_df = table(spark, "word string, n int", counts.items())
    return counts_df.selectExpr("*", "explode(sequence(1, n)) AS id")


@pytest.mark.parametrize(
    "options",
    [GramOptions(), GramOptions(max_list=2, max_dictionary=300, part_size=20)],
)
def test_variants_match_brute_force_on_dense_vocabulary(spark, no_broadcasts, options):
    rng = Random(0)
    words = (
        "".join(rng.choices(ALPHABET, [8, 4, 1, 1], k=2 + n % 17)) for n in range(3000)
    )
    counts = {word: rng.choice([1, 1, 1, 4, 5, 25, 130]) for word in words}
    counts |= {
        rng.choice(sorted(generate_single_edits(word))): 1
        for word in list(counts)
        if len(word) > 12
    }
    occurrences_df = make_occurrences_df(spark, counts)
    variants_df = find_spelling_variants(
        occurrences_df, min_length=2, min_count=1, options=options
    )
    assert_rows_equal(
        collect_sorted_tuples(variants_df), brute_force_corrections(counts)
    )


def test_extracts_words_from_full_text_and_resolves_correction_chains(spark):
    long_word = "".join(Random(1).choices("abcdefgh", k=30_000))
    rows = [
        *[
            (1, "Spelling, " * 625),
            (None, "speling\n" * 125),
            *[(2, "spelin-" * 5)] * 5,
        ],
        *[(3, "spelen " * 5 + "speli " * 9 + "spelon " * 4), (4, None), (5, "")],
        (6, "ÉCOLES " * 5 + "Écolez " * 25 + "écoles " * 25),
        (7, f"{long_word} " * 25 + f"{long_word[:9000]}{long_word[9001:]} " * 5),
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            find_spelling_variants(extract_words(table(spark, DOCS_SCHEMA, rows)))
        ),
        [
            ("spelling", None, "spelling", 625, 1, None),
            ("speling", "spelling", "spelling", 125, 2, 625),
            ("spelin", "speling", "spelling", 25, 2, 125),
            ("spelen", "spelin", "spelling", 5, 1, 25),
            ("Écoles", "Écolez", "Écolez", 5, 2, 25),
            ("Écolez", None, "Écolez", 25, 1, None),
            ("écoles", None, "écoles", 25, 1, None),
            (long_word, None, long_word, 25, 1, None),
            (long_word[:9000] + long_word[9001:], long_word, long_word, 5, 1, 25),
        ],
    )


def test_only_frequent_grams_are_extended(spark):
    words_df = make_df(
        spark, "word string", [(f"the{letter}xyz",) for letter in "abcdefgh"]
    )
    dictionary = build_dictionary(words_df, GramOptions(max_list=4))
    grams = [gram for gram, _, _ in dictionary.decompose("theaxyz", 7)]
    assert grams == ["^the", "thea", "hea", "ea", "ax", "xyz$", "yz$", "z$"]
    query_grams, min_matches = dictionary.lists_to_merge("theaxyz", 7)
    # Editing the "a" affects both rare grams, so the posting list of one of the two frequent grams is merged too.
    assert ([gram for gram, _, _ in query_grams], min_matches) == (
        ["thea", "ax", "^the"],
        1,
    )


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab$", min_size=3, max_size=20),
    st.sets(st.text("ab^$", min_size=2, max_size=5)),
)
def test_single_edits_meet_gram_match_lower_bound_for_any_dictionary(
    word, frequent_grams
):
    dictionary = GramDictionary(
        dict.fromkeys(range(21), Counter(frequent_grams)), part_size=10
    )
    for variant in generate_single_edits(word):
        if (n_deleted := len(word) - len(variant)) >= 0:
            postings = {
                entry[:2] for entry in dictionary.decompose(variant, len(variant))
            }
            query_grams, min_matches = dictionary.lists_to_merge(word, len(variant))
            n_matches = sum(
                bool({(g, pos), (g, pos - n_deleted)} & postings)
                for g, pos, _ in query_grams
            )
            assert n_matches >= min_matches >= 1


def test_ignores_null_words_and_rejects_invalid_dominance(spark):
    words_df = make_occurrences_df(spark, {None: 9, "": 9, "single": 5})
    assert collect_sorted_tuples(find_spelling_variants(words_df)) == [
        ("single", None, "single", 5, 0, None)
    ]
    with pytest.raises(ValueError, match="dominance"):
        find_spelling_variants(words_df, dominance=1)
