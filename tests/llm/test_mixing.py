import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from bandledger.llm import jobs, mixing
from bandledger.llm.flow import solve_min_cost_flow
from bandledger.llm.mixing import MixConfig
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import table, words

RNG = random.Random(5)
SOURCES = ["big"] * 12 + ["B", "a", "é", "", None, "z", "z"]
ROWS = [(n, "word " * RNG.randint(1, 30), RNG.choice(SOURCES)) for n in range(600)]
ROWS += [
    (7, "same id", "a"),
    (7, "same id", "a"),
    (None, "no id", "z"),
    (900, None, "hollow"),
]


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", source="string")


def compute_expected_targets(sizes, weight_cycle, max_epochs):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        if not (over_cap := [s for s in shares if shares[s] > max_epochs * sizes[s]]):
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del weights[source]


@pytest.mark.parametrize("seed", range(30))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pool_quotas = {pool: rng.sample("xyz", rng.randint(1, 2)) for pool in range(3)}
    quotas = {quota: rng.randint(0, 14) for quota in "xyz"}
    flow = solve_min_cost_flow(
        dict.fromkeys(pool_quotas, 8), pool_quotas, quotas, most_epochs=1.5
    )

    def is_feasible(usage):
        subsets = (
            [p for p in pool_quotas if mask[p]] for mask in product((0, 1), repeat=3)
        )
        return all(
            sum(usage[p] for p in pools)
            <= sum(quotas[q] for q in {q for p in pools for q in pool_quotas[p]})
            for pools in subsets
        )

    def objective(usage):
        return sum(usage), -sum(amount**2 for amount in usage)

    usage = [sum(n for (pool, _), n in flow.items() if pool == p) for p in pool_quotas]
    assert all(
        quota in pool_quotas[pool] and n > 0 for (pool, quota), n in flow.items()
    )
    assert all(
        sum(n for (_, q), n in flow.items() if q == s) <= quotas[s] for s in quotas
    )
    assert objective(usage) == max(
        map(objective, filter(is_feasible, product(range(13), repeat=3)))
    )


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    plan = mixing.plan_mix(make_documents_df(spark, ROWS), MixConfig((5, 2, 1)))
    sizes = Counter()
    sampled_words = Counter()
    rows = plan.collect()
    for _, text, source in ROWS:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(sizes, (5, 2, 1), 3)
    for row in rows:
        (allocation,) = row.sources
        sampled_words[allocation.source] += row.taken
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert allocation.source_size == sizes[allocation.source]
        assert allocation.target == pytest.approx(targets[allocation.source])
    assert len(rows) == len(ROWS) and any(targets[s] == 3 * sizes[s] > 0 for s in sizes)
    assert all(abs(sampled_words[source] - targets[source]) <= 16 for source in sizes)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rerun_plan = mixing.plan_mix(
            make_documents_df(spark, ROWS[::-1]), MixConfig((5, 2, 1))
        )
        assert collect_sorted_rows(rerun_plan.drop("sources")) == collect_sorted_rows(
            plan.drop("sources")
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_weight_cycle_continues_across_source_ranges(spark, as_if_huge):
    sizes = {f"host{n}": 1 + n % 7 for n in range(400)} | {None: 4, "é": 9, "Z": 2}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = mixing.plan_mix(make_documents_df(spark, rows), MixConfig((5, 2, 1)))
    targets = dict(plan.selectExpr("sources[0].source", "sources[0].target").collect())
    assert targets == pytest.approx(compute_expected_targets(sizes, (5, 2, 1), 3))


def test_shared_documents_are_allocated_to_underrepresented_source(spark):
    doc_sources = ["web"] * 100 + ["web,code,web"] * 50 + ["code"] * 10 + ["spam"] * 40
    docs = make_documents_df(
        spark, [(n, "word " * 10, names) for n, names in enumerate(doc_sources)]
    )
    docs = docs.withColumn("source", F.split("source", ","))
    plan = mixing.plan_mix(docs, MixConfig({"web": 7, "code": 3}))
    by_source = plan.selectExpr("size", "inline(sources)").groupBy("source")
    sampled_words = dict(by_source.agg(F.expr("sum(copies * size)")).collect())
    assert sampled_words == pytest.approx({"web": 1400, "code": 600, "spam": 0}, abs=10)
    copies = Counter(row.copies for row in plan.filter("doc_id < 160").collect())
    assert set(copies) == {1, 2} and copies[2] == pytest.approx(40, abs=2)


def test_mix_upsamples_whole_rows_without_broadcast(spark, no_broadcast, as_if_huge):
    docs = make_documents_df(
        spark, [(1, "a " * 100_000, None), (2, "b " * 200_000, "y"), (3, None, None)]
    )
    mixed_df = mixing.mix_corpus(docs, MixConfig({None: 1}))
    assert mixed_df.columns == docs.columns and [
        row.doc_id for row in mixed_df.collect()
    ] == [1, 1, 1]


def test_empty_table_returns_empty_mix(spark):
    assert (
        mixing.plan_mix(make_documents_df(spark, []), MixConfig((1,))).collect() == []
    )


def assert_near_targets(rows):
    """Assert each source is within 2% of its target, unless no selection of whole documents can be."""
    docs_by_source = defaultdict(list)
    for row in rows:
        assert row.taken in {row.size * copies for copies in range(4)}
        docs_by_source[row.source, row.target].append(row)
    for (_, target), docs in docs_by_source.items():
        subset_sums = 1
        for size in [doc.size for doc in docs] * 3:
            subset_sums |= subset_sums << size
        min_error = min(
            abs(n - target)
            for n, bit in enumerate(bin(subset_sums)[:1:-1])
            if bit == "1"
        )
        assert abs(sum(doc.taken for doc in docs) - target) <= max(
            0.02 * target, min_error + 1
        )


def test_job_meets_small_source_targets_and_is_deterministic(spark, tables_root):
    first_run, second_run = (
        jobs.source_mix(spark, str(tables_root / "sf0.001")).collect() for _ in "12"
    )
    assert sorted(first_run) == sorted(second_run)
    assert_near_targets(first_run)


def test_job_meets_targets_with_few_documents_or_skewed_sizes(spark, tmp_path):
    rng = random.Random(11)
    doc_specs = [
        (int(rng.lognormvariate(4, 1.5)), f"s{rng.randrange(40)}") for _ in range(300)
    ]
    doc_specs += [(20_000, None), *[(30, None)] * 700, (0, "blank")]
    rows = [
        (n, "w " * size or None, source) for n, (size, source) in enumerate(doc_specs)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_near_targets(jobs.source_mix(spark, str(tmp_path)).collect())
