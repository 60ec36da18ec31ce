from collections import defaultdict
from random import Random

from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCS_SCHEMA, table, random_text
from wattledger.llm.line_dedup import (
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)


def test_removes_lines_by_distinct_site_count_not_occurrence_count(
    spark, no_broadcasts
):
    unique_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (
            1,
            "a",
            "menu\nfirst\n\n  menu\r\nrefrain\non two",
            "first\n\nrefrain\non two",
        ),
        (2, "b", "on two\n \nmenu\n", "on two\n \n"),
        (3, None, "menu", ""),
        (3, "c", "Menu\n\nsame id", "Menu\n\nsame id"),
        *[(4, "a", "refrain\nmenu\nrefrain", "refrain\nrefrain")] * 3,
        (None, "a", "no id\nmenu", "no id"),
        (5, "a", "\nmenu\n".join(unique_lines), "\n".join(unique_lines)),
        (6, "a", None, None),
        (7, "a", "", ""),
    ]
    docs = table(
        spark, DOCS_SCHEMA, [(doc_id, text, site) for doc_id, site, text, _ in cases]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == docs.columns
    extras = ["extra"] * len(CONFLICTING_COLUMNS)
    assert_rows_equal(
        collect_sorted_tuples(cleaned_df),
        [(i, text, site, *extras) for i, site, _, text in cases],
    )


def test_near_duplicate_documents_count_as_one_site(spark, no_broadcasts):
    shared_text = "\n".join(random_text(n, 3) for n in range(30))
    cases = [
        *((n, f"site {n}", shared_text) for n in (None, 1, 2, 2)),
        *((n, f"site {n}", f"{shared_text}\nremark {n}") for n in (3, 4, 5)),
        *((n, f"site {n}", random_text(100 + n, 30)) for n in (6, 7)),
    ]
    rows = [(doc_id, f"menu\n{text}", site) for doc_id, site, text in cases]
    docs = table(spark, DOCS_SCHEMA, [*rows, (8, None), (9, "")])
    cleaned_df = remove_boilerplate(docs, min_sites=3, reprints_count=False).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        collect_sorted_tuples(cleaned_df),
        [*(case[::2] for case in cases), (8, None), (9, "")],
    )


def test_boilerplate_removal_matches_brute_force_on_random_documents(spark):
    rng, sites_by_line = Random(0), defaultdict(set)
    lines = [f"{pad}line {n}{pad}" for n in range(300) for pad in ("", " ", "\t")] + [
        "",
        " ",
    ]
    rows = [
        (n, rng.choices(lines, k=n % 17), f"site {rng.randrange(40)}")
        for n in range(400)
    ]
    for _, doc_lines, site in rows:
        for line in filter(None, map(str.strip, doc_lines)):
            sites_by_line[line].add(site)
    expected = [
        (n, "\n".join(x for x in doc_lines if len(sites_by_line[x.strip()]) < 10))
        for n, doc_lines, _ in rows
    ]
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(n, "\n".join(doc_lines), site) for n, doc_lines, site in rows],
    )
    assert collect_sorted_tuples(remove_boilerplate(docs), "doc_id", "text") == expected


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines_df = spark.range(1, 400).selectExpr(
        "id AS line_hash", "explode(sequence(1000 * id, 1001 * id - 1)) AS site"
    )
    estimates_df = build_site_sketches(lines_df, 7).selectExpr(
        "line_hash", "hll_sketch_estimate(sketch) AS n"
    )
    assert estimates_df.filter("(n >= 150) != (line_hash >= 150)").count() > 0
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=150, precision=7
    )
    assert collect_sorted_tuples(boilerplate_df) == list(zip(range(150, 400)))
