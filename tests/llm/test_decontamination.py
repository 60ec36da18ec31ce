import re
from random import Random

from tests.builders import read_landed_rows
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, random_words, table, random_text
from wattledger.llm import jobs, text_arrays
from wattledger.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    build_item_windows,
    find_shared_windows,
)
from wattledger.llm.templates import LITERAL, NAME, QUANTITY, TemplateExtractor

# The questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then buys {3} apples from {1}. On the way home {5} gives "
    "half of the apples back to {6}. How many {4} does {7} walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "3", "twelve", "miles", "Tom", "Ann", "Tom"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "Raj", "1,250.5", "40", "km", "Zoë", "Raj", "Zoë"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "Raj", "8", "40", "km", "Kim", "Zoë", "Lee"
)
PASSAGE = random_words(1, 40)
BENCHMARK_ITEMS = [
    *[
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, " ".join(PASSAGE)),
        (None, "which river flows past old ruins"),
    ],
    *[(3, " ".join(map(str, range(20)))), (4, "yes or no"), (5, None), (6, "")],
]
NO_MATCH = (None, "short_item")
CASES = [
    (1, f"Homework: {ORIGINAL_QUESTION} Show your work.", 1, "verbatim"),
    (2, ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), 1, "verbatim"),
    (3, ORIGINAL_QUESTION.lower(), 1, "verbatim"),
    (4, f"and so {QUESTION_VARIANT}", 1, "reparameterized"),
    (5, INCONSISTENT_VARIANT, None, None),
    (6, " ".join(PASSAGE[5:18]), 2, "verbatim"),
    (7, " ".join(PASSAGE[5:17]), None, None),
    (8, " ".join(PASSAGE[17:29]), None, None),
    (9, " ".join([random_text(2, 60_000), *PASSAGE]), 2, "verbatim"),
    (9, "the same id, but clean", None, None),
    *[(None, "Which river flows past old ruins?", None, "verbatim")] * 2,
    (10, " ".join(map(str, range(100, 130))), None, None),
    (11, "So, yes or no?", 4, "short_item"),
    (12, None, None, None),
    (13, "", None, None),
]


def get_shared_windows(docs, benchmark):
    return find_shared_windows(
        docs, build_item_windows(benchmark, OverlapConfig()), OverlapConfig()
    )


def test_detects_leaks_despite_case_changes_and_consistent_slot_substitutions(spark):
    docs = table(spark, DOCS_SCHEMA, [case[:2] for case in CASES])
    flagged_df = flag_contaminated(
        docs, table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )
    expected = [
        (doc_id, kind not in NO_MATCH, item_id, kind)
        for doc_id, _, item_id, kind in CASES
    ]
    assert_rows_equal(
        collect_sorted_tuples(
            flagged_df, "doc_id", "contaminated", "item_id", "leak_kind"
        ),
        expected,
    )


def test_detects_variants_with_different_value_lengths_and_pronouns(spark):
    question = "{0} buys {1} figs from {2} and {3} eats {4} of them. How many can {5} give to {6}?"
    short = question.format("Tom", "12", "Ann", "he", "3", "Tom", "Ann")
    long = question.format(
        "Mary Jo", "twenty-five", "O'Neil", "she", "3/5", "Mary Jo", "O'Neil"
    )
    inconsistent = question.format(
        "Mary Jo", "two hundred", "Li Na", "she", "9", "Mary Li", "Na Li"
    )
    docs = table(
        spark, DOCS_SCHEMA, [(1, f"Question {short}"), (2, long), (3, inconsistent)]
    )
    for items, expected in [
        ([(1, short)], [(1, 1, 1, False), (2, 1, 1, True)]),
        ([(2, long)], [(1, 2, 1, True), (2, 2, 1, False)]),
        ([(1, short), (2, long)], [(1, 1, 2, False), (2, 2, 2, False)]),
    ]:
        leaks_df = find_leaks(docs, table(spark, "item_id bigint, text string", items))
        assert (
            collect_sorted_tuples(
                leaks_df, "doc_id", "item_id", "n_items", "reparameterized"
            )
            == expected
        )


def test_detects_reparameterized_questions_that_are_mostly_slots(spark):
    # The questions are synthetic test data.
    items = {
        1: "Tom drives 60 miles in 2 hours. How far in 5 hours?",
        2: "What is 15 percent of 200 dollars?",
        3: "Al has 1 euro, Bo won 2 euros, Cy got 3 euros, Di has 4 euros, Ed owes 5 euros",
    }
    texts = {
        1: "Ann drives 90 km in 3 hours. How far in 7 hours?",
        2: "try this: What is 20 percent of 350 euros? Show your work.",
        3: "Jo has 6 yen, Li won 7 pesos, Mo got 8 pesos, Pat has 9 pesos, Vi owes 10 pesos",
        4: "Jo has 6 yen, Li won 7 pesos, Mo got 8 pesos, Pat has 9 pesos, Vi left",
        5: "Ann walks 90 km in 3 hours. How far in 7 hours?",
        6: "That is 20 percent of 350 euros.",
    }
    docs = table(spark, DOCS_SCHEMA, texts.items())
    benchmark = table(spark, "item_id bigint, text string", items.items())
    leaks_df = find_leaks(docs, benchmark)
    actual = collect_sorted_tuples(
        leaks_df, "doc_id", "item_id", "matched_words", "reparameterized"
    )
    assert actual == [
        (1, 1, 9, True),
        (2, 2, 5, True),
        (3, 3, 15, True),
        (4, 3, 13, True),
    ]


def test_handles_symbols_unknown_units_equal_numbers_and_common_words_as_names(spark):
    # The questions are synthetic test data.
    substitutions = {
        "A shirt costs {} and is reduced by {}. What is the new price?": (
            ["$20", "15%"],
            ["35 euros", "10 percent"],
        ),
        "A train covers {} in {}. What is its speed?": (
            ["120 km", "2 hours"],
            ["900 m", "30 s"],
        ),
        "{0} has {1} red boxes and {2} blue boxes. How many boxes does {0} have?": (
            ["Tom", 3, 3],
            ["Ann", 4, 7],
        ),
        "{0} has {1} apples and gives {2} to {3}. How many apples does {0} have left?": (
            ["Will", 5, 2, "Ann"],
            ["Raj", 9, 4, "Kim"],
        ),
        "When does car {} pass car {}?": ("AB", "XY"),
        "Who wrote {}?": (["Moby Dick"], ["Moby Dick"]),
    }
    items, variants = (
        [template.format(*values[i]) for template, values in substitutions.items()]
        for i in (0, 1)
    )
    benchmark = table(spark, "item_id bigint, text string", enumerate(items))
    flagged_df = flag_contaminated(
        table(spark, DOCS_SCHEMA, enumerate(variants)), benchmark
    )
    expected = [*((n, n, "reparameterized") for n in range(5)), (5, 5, "short_item")]
    assert (
        collect_sorted_tuples(flagged_df, "doc_id", "item_id", "leak_kind") == expected
    )


# Synthetic templates: A and B are names, M is money, P is a percentage, and U and V are
# quantities in units u and v.
TEMPLATES = [
    "A coat costs {M} and is marked down by {P}. What is the price now?",
    "{A} carries {U} to the mill and sells {U} to {B}. How many {u} does {A} still hold?",
    "If a pump moves {U} in {V}, how long does it take to move {U}?",
    "{A} lends {B} {M} at {P} interest. How much does {B} owe {A} after {V}?",
    "The wire draws {U} when cold and {U} when warm. Find the change.",
    "What is {P} of {M} rounded down?",
]
NAMES = [
    "Will",
    "Mary Jo",
    "Zoë",
    "O'Neil",
    "Raj",
    "May",
    "Li Na",
    "Jean-Luc",
    "Kim",
    "Bo",
]
UNITS = "m s g h amps furlongs stone bushels ohms Hz km/h kPa knots fathoms mol".split()
MONEY_FORMATS = [
    "${}",
    "€{}",
    "₹{}",
    "{} €",
    "{}¢",
    "{} zloty",
    "{} kronor",
    "{} CHF",
    "{} dollars",
]


def fill_template(template, rng):
    class SlotValues(dict):
        def __missing__(self, slot):
            formats = {
                "M": MONEY_FORMATS,
                "P": ["{}%", "{} %", "{}‰", "{} pct", "{} per cent"],
            }
            fmt = rng.choice(formats.get(slot) or ["{} " + self[slot.lower()]])
            return fmt.format(rng.choice([3, 3, 12.5, "1,200", rng.randrange(1000)]))

    return template.format_map(
        SlotValues(zip("ABuv", rng.sample(NAMES, 2) + rng.sample(UNITS, 2)))
    )


def test_detects_injected_variants_without_join_explosion(spark):
    rng = Random(0)
    items = [(n, fill_template(TEMPLATES[n % 6], rng)) for n in range(2004)]
    prefixes = ["", "try this ", "Exercise: ", "see page 4 ", "Question "]
    variants = [
        f"{prefixes[n % 5]}{fill_template(TEMPLATES[n % 6], rng)} {random_text(n, 9)}"
        for n, _ in items
    ]
    # Negative examples: the same template words and values in shuffled order.
    negatives = [
        " ".join(rng.sample(words, len(words))) for words in map(str.split, variants)
    ]
    docs = table(spark, DOCS_SCHEMA, enumerate(variants + negatives))
    benchmark = table(spark, "item_id bigint, text string", items)

    leaks = collect_sorted_tuples(
        find_leaks(docs, benchmark), "doc_id", "item_id % 6", "n_items"
    )
    assert leaks == [(n, n % 6, 334) for n in range(2004)]
    assert get_shared_windows(docs, benchmark).count() < 30 * (
        len(items) + len(variants)
    )


def test_currency_code_and_amount_form_one_slot_in_either_order(spark):
    # The question is synthetic test data.
    question = "A ticket costs {} today and a pass {}. Which is cheaper?"
    prices = [("USD 35", "USD 90"), ("CHF 1,250.50", "CHF 7"), ("12 SEK", "40 SEK")]
    benchmark = table(
        spark, "item_id bigint, text string", [(0, question.format("$20", "$65"))]
    )
    docs = table(
        spark, DOCS_SCHEMA, enumerate(question.format(*pair) for pair in prices)
    )
    flagged_df = flag_contaminated(docs, benchmark)
    assert collect_sorted_tuples(flagged_df, "item_id", "leak_kind") == [
        (0, "reparameterized")
    ] * len(prices)


def test_number_list_matches_only_with_adjacent_words(spark):
    # The questions are synthetic test data.
    item_numbers, doc_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (0, 100)
    )
    template = "{0} throws a die while {1} writes down the scores that {0} calls out to {1}: {2}"
    items = {
        1: f"Find the mean of {item_numbers}",
        2: f"{item_numbers} and 20",
        3: template.format("Tom", "Ann", "1 2 3 4 1 1 1 1 1 1 1 1"),
    }
    texts = {
        1: f"Find the mean of {doc_numbers}",
        2: doc_numbers,
        3: template.format("Raj", "Kim", "6 5 4 3 2 1 2 3 4 5 6 5"),
        4: f"Find the mean of 5 6 7 8 or else see this table: {doc_numbers}",
        5: "pages 31 32 33 34 35 36 37 38 39 40 41 42 and 43",
    }
    docs = table(spark, DOCS_SCHEMA, texts.items())
    benchmark = table(spark, "item_id bigint, text string", items.items())
    assert collect_sorted_tuples(find_leaks(docs, benchmark), "doc_id", "item_id") == [
        (1, 1),
        (3, 3),
    ]
    assert get_shared_windows(docs, benchmark).filter("doc_id = 2").isEmpty()


def test_slots_end_at_sentence_or_text_boundaries_for_any_chunk_size(monkeypatch):
    texts = [
        b"",
        b"Mary Jo Lee ran two hundred km. Ann. Bo saw 3 4, Cy",
        b"",
        b"Di Eve",
        b"",
    ]
    expected_types = [
        NAME,
        LITERAL,
        QUANTITY,
        NAME,
        NAME,
        LITERAL,
        QUANTITY,
        QUANTITY,
        NAME,
        NAME,
    ]
    _, unchunked = TemplateExtractor().read(texts)
    for chunk_size in range(1, 60):
        monkeypatch.setattr(text_arrays, "STRETCH_CHARS", chunk_size)
        _, chunked = TemplateExtractor().read(texts)
        assert (chunked.types.tolist(), chunked.offsets.tolist()) == (
            expected_types,
            [0, 0, 9, 9, 10, 10],
        )
        assert chunked.values.tolist() == unchunked.values.tolist()


def test_drops_only_contaminated_rows(spark, no_broadcasts):
    docs = table(spark, DOCS_SCHEMA, [case[:2] for case in CASES])
    clean_df = drop_contaminated(
        docs, table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        collect_sorted_tuples(clean_df, "doc_id", "text"),
        [c[:2] for c in CASES if c[3] in NO_MATCH],
    )


def test_common_phrase_counts_toward_overlap_without_join_explosion(spark):
    common_prefix = random_text(1000, 10)
    items = [(n, f"{common_prefix} {random_text(n, 20)}") for n in range(200)]
    benchmark = table(spark, "item_id bigint, text string", items)
    texts = {n: f"{common_prefix} {random_text(500 + n, 5)}" for n in range(200)}
    texts[200] = f"{common_prefix} {random_text(7, 3)}"
    texts[201] = f"{common_prefix} {random_text(7, 2)}"
    texts[202] = f"{common_prefix} and later {' '.join(random_words(9, 20)[-8:])}"
    docs = table(spark, DOCS_SCHEMA, texts.items())

    leaks = collect_sorted_tuples(
        find_leaks(docs, benchmark), "doc_id", "item_id", "matched_words"
    )
    assert leaks == [(200, 7, 13), (202, 9, 18)]
    item_classes_df = (
        build_item_windows(benchmark, OverlapConfig())
        .select("item_class", "id")
        .distinct()
    )
    pairs = collect_sorted_tuples(
        get_shared_windows(docs, benchmark).join(item_classes_df, "item_class"),
        "doc_id",
        "id",
    )
    assert set(pairs) == {(200, 7), (201, 7), (202, 9)}


def test_job_flags_documents_sharing_a_13_gram_with_a_benchmark_item(spark, fleet_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_landed_rows(fleet_dir, "benchmark")
        )
    )
    docs = read_landed_rows(fleet_dir, "documents")
    expected = [
        (doc["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = jobs.benchmark_leaks(spark, fleet_dir)
    assert_rows_equal(
        collect_sorted_tuples(result_df, "doc_id", "contaminated"), expected
    )
