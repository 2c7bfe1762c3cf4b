"""Tests for source mixing: capped water-filling allocation and resampling to the resulting targets."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from homelake.llm.mixing import cyclic_weights, allocate_targets, plan_mix
from homelake.llm.queries import source_mix
from homelake.operators.frames import create_local_df
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, as_tuples, make_corpus, split_words


def reference_targets(rows) -> dict:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (sizes.total() - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def assert_targets_are_met(ledger, rows) -> None:
    by_source = defaultdict(list)
    for row in ledger:
        by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in ledger) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in reference_targets(rows).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        max_size = max(row.size * n for row, n in Counter(source_rows).items())
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


@pytest.mark.parametrize(
    "budget, expected",
    [
        (60, [20, 20, 20, 0]),
        (200, [20, 80, 100, 0]),
        (9000, [20, 80, 2000, 0]),
        (0, [0] * 4),
    ],
)
def test_allocate_targets_redistributes_excess_above_caps(spark, budget, expected):
    sources = create_local_df(
        spark,
        [(10, 1.0), (40, 1.0), (1000, 1.0), (5000, 0.0)],
        "source_size bigint, weight double",
    )
    allocations = values(allocate_targets(sources, budget, 2), "source_size", "target")
    assert [target for _, target in allocations] == pytest.approx(expected)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a10", "a2", "\uffff", "😀", None]
    weights = cyclic_weights(
        make_corpus(spark, [(1, "", "en", source) for source in sources * 2]), [5, 2, 1]
    )
    assert dict(weights.collect()) == dict(zip(sources, cycle([5, 2, 1])))


def test_source_mix_meets_targets_on_realistic_corpus(spark, data_dir, documents):
    assert_targets_are_met(source_mix(spark, data_dir).collect(), documents)


def test_mix_matches_ledger_for_edge_case_rows(odd_docs, no_docs):
    mix = plan_mix(odd_docs, cyclic_weights(odd_docs, [5, 2, 1]))
    ledger = mix.ledger().collect()
    mixed_df = mix.apply(odd_docs)
    assert_targets_are_met(ledger, EDGE_CASE_ROWS)
    assert mixed_df.columns == odd_docs.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in ledger for _ in range(row.copies)
    )
    assert Counter(values(mixed_df, "doc_id", "source")) == expected_counts
    empty_mix = plan_mix(no_docs, cyclic_weights(no_docs, [1]))
    assert empty_mix.ledger().collect() == empty_mix.apply(no_docs).collect() == []


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_corpus(
        spark,
        [(k, "a b", "en", "web" if k % 10 else "unweighted") for k in range(3000)],
    )
    weights = create_local_df(
        spark, [("web", 1), ("absent", 9)], "source string, weight int"
    )

    def sample_rows(df, seed):
        return as_tuples(plan_mix(df, weights, budget_share=0.5, seed=seed).apply(df))

    baseline = sample_rows(docs, 1)
    assert len(set(baseline)) == 1500 and {row[3] for row in baseline} == {"web"}
    assert baseline == sample_rows(docs.repartition(3), 1) != sample_rows(docs, 2)


@pytest.mark.parametrize("share, book_copies", [(0.15, 0), (0.85, 1), (1.15, 1)])
def test_short_documents_compensate_for_long_document_at_cutoff(
    spark, share, book_copies
):
    docs = make_corpus(spark, [(k, "word " * (10 if k else 8000)) for k in range(201)])
    mix = plan_mix(docs, cyclic_weights(docs, [1]), budget_share=share)
    copies = Counter(values(mix.apply(docs), "doc_id"))
    assert copies == Counter(dict(values(mix.ledger(), "doc_id", "copies")))
    assert copies[0] == book_copies and sum(values(mix.ledger(), "taken")) == round(
        share * 10_000
    )


def test_plan_mix_accepts_custom_size_column(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "'' AS text", "'web' AS source", "nullif(id % 4, 0) AS cut"
    )
    mixed_df = plan_mix(
        docs, cyclic_weights(docs, [1]), budget_share=1.5, size=docs.cut
    ).apply(docs)
    assert mixed_df.groupBy().sum("cut").first()[0] == 900
