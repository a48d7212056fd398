"""Check that roll rates match a month-by-month reference without a group per account-month."""

import random
from collections import Counter, defaultdict

from oddsmith.operators.roll_rates import roll_rates
from oddsmith.runtime import create_small_df
from tests.support import get_shuffle_row_counts

STATUSES_SCHEMA = "product string, account long, month int, level int"


def reference_roll_rates(records):
    levels = {}
    for product, account, month, level in records:
        if month is not None and level is not None:
            key = product, account, month
            levels[key] = max(level, levels.get(key, level))
    accounts_by_transition = defaultdict(list)
    totals = Counter()
    for (product, account, month), level in levels.items():
        if (product, account, month + 1) in levels:
            accounts_by_transition[
                product, level, levels[product, account, month + 1]
            ].append(account)
            totals[product, level] += 1
    return sorted(
        (
            *transition,
            len(accounts),
            len(set(accounts) - {None}),
            len(accounts) / totals[transition[:2]],
        )
        for transition, accounts in accounts_by_transition.items()
    )


def get_aggregate_group_counts(plan):
    """Yield the number of groups output by each aggregate node in an executed plan."""
    if plan.nodeName().endswith("Aggregate"):
        yield plan.metrics().apply("numOutputRows").value()
    for i in range(plan.children().size()):
        yield from get_aggregate_group_counts(plan.children().apply(i))


def test_aggregations_avoid_one_group_per_account_month(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    n_accounts, n_months = 200, 96
    statuses_df = session.range(n_accounts * n_months).selectExpr(
        f"id DIV {n_months} AS account", f"-int(id % {n_months}) AS month", "0 AS level"
    )
    rates_df = roll_rates(statuses_df)
    assert rates_df.collect() == [(0, 0, n_accounts * (n_months - 1), n_accounts, 1.0)]
    max_groups = max(
        get_aggregate_group_counts(rates_df._jdf.queryExecution().executedPlan())
    )
    assert 0 < max_groups < n_accounts * n_months / 10


def test_constant_five_year_history_shuffles_one_row_per_account_twice(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    n_accounts, n_months = 1000, 60
    statuses_df = session.range(n_accounts * n_months, numPartitions=4).selectExpr(
        f"id DIV {n_months} AS account", f"-int(id % {n_months}) AS month", "0 AS level"
    )
    rates_df = roll_rates(statuses_df)
    assert rates_df.collect() == [(0, 0, n_accounts * (n_months - 1), n_accounts, 1.0)]
    assert [n for n in get_shuffle_row_counts(rates_df) if n >= n_accounts] == [
        n_accounts
    ] * 2


def test_account_count_is_distinct_across_spans_and_excludes_nulls(spark):
    records = [
        (product, account, month, 0)
        for product, account in [("card", 1), ("loan", 1), ("loan", 1), ("loan", None)]
        for month in range(-200, 201)
    ]
    rates_df = roll_rates(create_small_df(spark, records, STATUSES_SCHEMA), ["product"])
    assert sorted(rates_df.collect()) == [
        ("card", 0, 0, 400, 1, 1.0),
        ("loan", 0, 0, 800, 1, 1.0),
    ]


def test_empty_input_produces_no_transitions(spark):
    assert (
        roll_rates(create_small_df(spark, [], STATUSES_SCHEMA), ["product"]).collect()
        == []
    )


def test_long_histories_with_gaps_duplicates_and_nulls(spark):
    rng = random.Random(1)
    months = [None, *range(-100, 100), -(2**31), 1 - 2**31, 2**31 - 2, 2**31 - 1]
    records = [
        (product, account, month, rng.choice([None, -1, 0, 0, 0, 1, 2, 5, 90]))
        for product in ("card", "loan")
        for account in (None, *range(12))
        for month in months
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    rng.shuffle(records)
    rates_df = roll_rates(create_small_df(spark, records, STATUSES_SCHEMA), ["product"])
    assert sorted(rates_df.collect()) == reference_roll_rates(records)


def test_non_consecutive_months_produce_no_transitions(spark):
    records = [("loan", 1, month, 0) for month in (-64, -33, -31, 0, 32, 63, 65)]
    assert (
        roll_rates(
            create_small_df(spark, records, STATUSES_SCHEMA), ["product"]
        ).collect()
        == []
    )
