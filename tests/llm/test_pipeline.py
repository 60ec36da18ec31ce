import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import make_arrow_table, read_landed_rows
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import random_words, table, random_text
from wattledger.llm.tables import SCHEMAS, materialize_as_parquet

QUESTION = random_text(1000, 20)
CLEAN_DOCS = {n: random_text(n, 100) for n in range(24)}
# The documents that each stage must drop.
DROPPED_DOCS_BY_STAGE = {
    "language_id": {30: None, 31: "12 + 7 = 19"},
    "line_dedup": {32: "All rights reserved"},
    "near_dedup": {
        34: f"{CLEAN_DOCS[2]} and more",
        **dict.fromkeys(range(40, 52), CLEAN_DOCS[3]),
    },
    "decontamination": {35: f"{random_text(35, 50)} {QUESTION}"},
}


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark = make_arrow_table(SCHEMAS["benchmark"], [(1, QUESTION)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in CLEAN_DOCS.items()
    }
    texts |= {
        doc_id: text
        for dropped in DROPPED_DOCS_BY_STAGE.values()
        for doc_id, text in dropped.items()
    }
    rows = [
        (n, text, "en", f"s{n % 12}") if n else (n, text) for n, text in texts.items()
    ]
    docs = table(spark, SCHEMAS["documents"], rows)

    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(DROPPED_DOCS_BY_STAGE[name])
        assert (docs.dtypes, collect_sorted_tuples(docs, "doc_id")) == (
            input_dtypes,
            sorted(zip(remaining_ids)),
        )
    expected = [(doc_id, text, len(text)) for doc_id, text in CLEAN_DOCS.items()]
    assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars") == expected

    mixed_rows = collect_sorted_tuples(
        mixing_stage(spark, docs, str(tmp_path)), "doc_id", "epoch"
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        epoch for _, epoch in mixed_rows
    } == {0, 1}
    assert abs(len(mixed_rows) - 1.5 * len(CLEAN_DOCS)) <= 3


def test_keeps_one_intact_copy_of_article_with_near_duplicates_in_every_source(spark):
    def make_variant(n):
        words = random_words(7, 600)
        words[3 * n] = f"edit{n}"
        paragraphs = (
            " ".join(words[start : start + 60]) for start in range(0, 600, 60)
        )
        return "\n".join(["A title", *paragraphs, "The end"])

    texts = {n: make_variant(n) for n in range(200)} | {
        n: random_text(n, 40) for n in range(200, 210)
    }
    rows = [
        (n, f"{text}\nAll rights reserved", "en", f"s{n % 20}")
        for n, text in texts.items()
    ]
    docs = materialize_as_parquet(
        corpus_pipeline.line_dedup(spark, table(spark, SCHEMAS["documents"], rows), "")
    )
    actual = collect_sorted_tuples(
        corpus_pipeline.near_dedup(spark, docs, ""), "doc_id", "text"
    )
    assert actual == [(n, texts[n]) for n in (0, *range(200, 210))]


def test_language_id_drops_unrecognized_text_and_fills_missing_labels(
    spark, fleet_dir, caplog
):
    corpus = read_landed_rows(fleet_dir, "documents")
    # Synthetic test data: two writing systems absent from the corpus, and random letters.
    unrecognized_texts = [
        "Ветер вращает лопасти турбины.",
        "风推动涡轮机的叶片。",
        random_text(1, 80),
    ]
    rows = [doc | {"lang": None} if doc["doc_id"] % 5 == 0 else doc for doc in corpus]
    rows += [(-1, text, lang) for text in unrecognized_texts for lang in ("fr", None)]
    docs = table(spark, SCHEMAS["documents"], rows)
    lang_by_id = dict(
        collect_sorted_tuples(
            corpus_pipeline.language_id(spark, docs, ""), "doc_id", "lang"
        )
    )
    assert -1 not in lang_by_id and None not in lang_by_id.values()
    assert sum(
        lang_by_id.get(doc["doc_id"]) == doc["lang"] for doc in corpus
    ) >= 0.98 * len(corpus)

    unlabelled_df = table(
        spark, SCHEMAS["documents"], [(1, "words"), (2, "12"), (3, None)]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.language_id(spark, unlabelled_df, ""), "doc_id"
    ) == [(1,)]
    assert "No document has a language label" in caplog.text


def test_pipeline_handles_edge_case_rows_end_to_end(spark, tmp_path):
    long_text = random_text(1, 80_000)
    short_text = random_text(2, 3)
    rows = [
        *[(1, long_text, "en", "a")] * 2,
        (None, short_text),
        (2, ""),
        (3, None, "en"),
        (),
    ]
    for name, table_rows in {"documents": rows, "benchmark": [(None, None)]}.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], table_rows), tmp_path / f"{name}.parquet"
        )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(mixed_df.filter("epoch = 0"), "doc_id", "text") == [
        (None, short_text),
        (1, long_text),
    ]
