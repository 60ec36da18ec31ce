import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.builders import read_landed_rows
from tests.compare import rows_of, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA, table, random_text
from wattledger.llm import jobs
from wattledger.llm.mixing import MixConfig, build_mixed_corpus, plan_mix

SOURCE_SIZES = {
    "B": 40,
    "a": 900,
    "b": 300,
    "é": 2000,
    "": 5,
    "😀": 260,
    "\uffff": 700,
    None: 400,
}
ROWS = [
    *(
        (1000 * rank + n, random_text(1000 * rank + n, 1 + n % 9), source)
        for rank, (source, size) in enumerate(SOURCE_SIZES.items())
        for n in range(size // 5)
    ),
    *[(-1, None, "a"), (-2, " \n", "wordless"), (None, "no\u00a0id\x0bhere", "é")],
    *[(-3, "same row", "é")] * 3,
]


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([3, 1, 2]))
    )
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, w in uncapped_weights.items()
            if budget_per_weight * w > 2 * sizes[s]
        }
        if not capped:
            return sizes, targets | {
                s: budget_per_weight * weight for s, weight in uncapped_weights.items()
            }
        targets |= capped
        uncapped_weights = {
            s: weight for s, weight in uncapped_weights.items() if s not in capped
        }


def assert_meets_targets(plan, rows):
    sizes, targets = compute_expected_targets(rows)
    assert len(plan) == len(rows)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    for source, source_rows in by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        tolerance = max(row["size"] for row in source_rows) / 2
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source]) <= tolerance
        )
        epochs = targets[source] // max(sizes[source], 1)
        copies = {row["taken"] / row["size"] for row in source_rows if row["size"]}
        assert copies <= {epochs, min(epochs + 1, 2)}


def test_sources_meet_redistributed_targets_within_tolerance(spark, no_broadcasts):
    docs = table(spark, DOCS_SCHEMA, ROWS)
    plan = rows_of(plan_mix(docs, jobs.TRAINING_MIX))
    assert_meets_targets(plan, ROWS)

    corpus_df = build_mixed_corpus(docs.repartition(5), jobs.TRAINING_MIX)
    assert corpus_df.columns == [*docs.columns, "epoch"]
    planned_counts = Counter(
        (row["doc_id"], epoch) for row in plan for epoch in range(row["copies"])
    )
    assert (
        Counter(collect_sorted_tuples(corpus_df, "doc_id", "epoch")) == planned_counts
    )


def test_partial_epoch_selects_documents_with_smallest_sampling_keys(spark):
    rows = [row for row in ROWS if row[0] is not None and row[0] >= 0]
    docs = table(spark, DOCS_SCHEMA, rows).selectExpr("*", "'mine' AS Epoch")
    sizes, targets = compute_expected_targets(rows)
    candidates_by_source = defaultdict(list)
    hashed_rows = collect_sorted_tuples(
        docs, "doc_id", "text", "source", "xxhash64(7L, doc_id, text)"
    )
    for doc_id, text, source, hash_value in hashed_rows:
        uniform = ((hash_value % 2**64 >> 12) + 0.5) / 2**52
        candidates_by_source[source].append(
            (-math.log(uniform) / (1 + doc_id % 3), doc_id, len(text.split()))
        )
    expected = []
    for source, candidates in candidates_by_source.items():
        epochs, remaining = divmod(targets[source], sizes[source])
        for _, doc_id, size in sorted(candidates):
            expected += [
                (doc_id, "mine", n)
                for n in range(int(epochs) + (size / 2 <= remaining))
            ]
            remaining -= size

    mixed_df = build_mixed_corpus(
        docs, MixConfig((3, 1, 2), 1.5, 2, quality="1 + doc_id % 3", seed=7)
    )
    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch", "epoch_1") == sorted(
        expected
    )


def test_source_mix_job_meets_targets(spark, fleet_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_landed_rows(fleet_dir, "documents")
    ]
    assert_meets_targets(rows_of(jobs.source_mix(spark, fleet_dir)), rows)


def test_sampling_is_weighted_by_quality(spark):
    rows = [
        *((n, "word", "web") for n in range(20_000)),
        (-1, "long " * 20_000, "unnamed"),
    ]
    config = MixConfig({"web": 1}, budget=0.025, quality="IF(doc_id % 2 = 0, 0.8, 0.2)")
    sampled_df = plan_mix(table(spark, DOCS_SCHEMA, rows), config).filter("taken > 0")
    counts = dict(
        collect_sorted_tuples(
            sampled_df.selectExpr("doc_id % 2 AS parity").groupBy("parity").count()
        )
    )
    assert sum(counts.values()) == 1000
    assert counts[0] == pytest.approx(795, abs=45)
