"""Test that skew-resistant operators match their naive equivalents and balance work across partitions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from smeltery.operators import ordered
from smeltery.operators.graphs import connected_components, MAX_BROADCAST_HOPS
from smeltery.operators.intervals import find_covering_intervals
from smeltery.operators.skew import (
    MAX_BROADCAST_ROWS,
    repartition_unless_skewed,
    is_small,
    lookup_join,
)
from smeltery.schemas import Table
from smeltery.session import materialize
from tests.support import assert_same_records, by_key, make_df, records

NUM_ROWS = 30_000


def make_int_df(spark, columns, rows):
    return make_df(
        spark,
        Table("numbers", dict.fromkeys(columns, "int")),
        (dict(zip(columns, row)) for row in rows),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows keyed "hot", a third keyed null, and the rest in small groups."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 997) END AS team",
        "nullif(hash(id) % 50, 0) AS place",
        "nullif(hash(id, 1) % 1000, 7) AS value",
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_running_measures_match_native_window_functions(skewed, by):
    value = col("value")
    window = Window.partitionBy(*by).orderBy("place", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy(*by)
        .orderBy(desc("place"), desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measure_pairs = {
        "count": (ordered.count_before(), count("*").over(preceding)),
        "sum": (ordered.sum_before(value), zeroifnull(F.sum(value).over(preceding))),
        "max": (ordered.max_before(value), F.max(value).over(preceding)),
        "min": (ordered.min_before(value), F.min(value).over(preceding)),
        "rest": (ordered.sum_after(col("id")), zeroifnull(F.sum("id").over(following))),
        "previous": (ordered.previous_row("value"), lag(struct(value)).over(window)),
        "next": (ordered.next_row("value"), lead(struct(value)).over(window)),
    }
    actual_df = ordered.with_running_measures(
        skewed,
        by,
        ["place", "id"],
        **{name: pair[0] for name, pair in measure_pairs.items()},
    )
    expected_df = skewed.withColumns(
        {name: pair[1] for name, pair in measure_pairs.items()}
    )
    assert records(actual_df.orderBy("id")) == records(expected_df.orderBy("id"))


def test_only_large_groups_are_sliced(skewed):
    sliced_df = ordered.Ordering(skewed, ["team"], ["place", "id"]).slice(skewed)
    slice_sizes = records(sliced_df.groupBy("team", ordered.SLICE).count())
    assert max(row["count"] for row in slice_sizes) < NUM_ROWS / 10
    assert {row["team"] for row in slice_sizes if row[ordered.SLICE]} == {"hot", None}


def test_repartitions_by_key_only_without_hot_keys(skewed):
    assert repartition_unless_skewed(skewed, ["team"]) is skewed
    assert ordered.Ordering(skewed, ["team"], ["id"]).colocate(skewed) is skewed
    value_ordering = ordered.Ordering(skewed, ["value"], ["id"])
    for df in (
        repartition_unless_skewed(skewed, ["value"]),
        value_ordering.colocate(skewed),
    ):
        key_partitions_df = df.select("value", spark_partition_id())
        assert (
            key_partitions_df.distinct().count()
            == skewed.select("value").distinct().count()
        )


@pytest.mark.parametrize("size", [3_000_000, 6_000_000])
@pytest.mark.parametrize("in_order", [False, True])
def test_partition_size_stays_bounded_as_input_grows(spark, size, in_order):
    df = spark.range(size).selectExpr("id", "id DIV 1000 AS team")
    key_columns = ["team"]
    partitioned_df = (
        ordered.Ordering(df, key_columns, ["id"]).colocate(df)
        if in_order
        else repartition_unless_skewed(df, key_columns)
    )
    partition_sizes = [
        row["count"]
        for row in records(partitioned_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 350_000


def test_key_exceeding_partition_size_is_hot_despite_small_row_share(spark):
    df = spark.range(6_000_000).selectExpr("if(id % 10 = 0, -1, id DIV 1000) AS team")
    assert repartition_unless_skewed(df, ["team"]) is df


@pytest.mark.parametrize("in_two_levels", [False, True])
def test_top_n_rows_uses_two_stage_merge_above_row_threshold(
    spark, monkeypatch, capsys, in_two_levels
):
    if in_two_levels:
        monkeypatch.setattr(ordered, "MAX_MERGED_ROWS", 1)
    top_df = ordered.top_n_rows(
        spark.range(100_000, numPartitions=200), [desc("id")], 2, "rank"
    )
    top_df.explain()
    plan = capsys.readouterr().out
    assert (
        "hashpartitioning(_lane" in plan
    ) == in_two_levels and "Coalesce" not in plan
    assert by_key(top_df, "id", key="rank") == {1: 99_999, 2: 99_998}


def test_is_small_is_exact_and_short_circuits(spark):
    sizes = [0, MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1, 10**15]
    assert [is_small(spark.range(size).filter("id >= 0")) for size in sizes] == [
        True,
        True,
        False,
        False,
    ]


def test_top_n_rows_rejects_negative_limit(skewed):
    with pytest.raises(ValueError):
        ordered.top_n_rows(skewed, ["id"], -1, "position")


def test_large_lookup_join_distributes_hot_keys_across_partitions(
    spark, skewed, nothing_is_small
):
    counts_df = skewed.groupBy("team").count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_rows = records(
            lookup_join(skewed, counts_df, ["team"], "id", NUM_ROWS).withColumn(
                "task", spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    partition_ids = [row.pop("task") for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < NUM_ROWS / 4
    assert_same_records(
        joined_rows,
        records(
            skewed.withColumn("count", count("*").over(Window.partitionBy("team")))
        ),
    )


def test_finds_roots_and_depths_in_chain_and_star_graphs(spark, either_size):
    chain = [(node, node - 1) for node in range(1, 70)]
    star = [(node, 100) for node in range(101, 300)]
    roots_df = MAX_BROADCAST_HOPS(
        materialize(make_int_df(spark, ["node", "parent"], chain + star), "links")
    ).rows
    assert {row.node: (row.root, row.depth) for row in roots_df.collect()} == {
        **{node: (0, node) for node, _ in chain},
        **{node: (100, 1) for node, _ in star},
    }


def test_connected_components_match_label_propagation(spark, either_size):
    rng = Random(3)
    path = rng.sample(range(25), 25)
    edges = [
        *zip(path, path[1:]),
        *((node, 99) for node in range(90, 99)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(make_int_df(spark, ["a", "b"], edges))
    assert by_key(components_df, "root", key="node") == {
        node: root for node, root in labels.items() if node != root
    }


def test_covering_intervals_match_brute_force_search(spark, either_size):
    rng = Random(4)
    starts = [rng.randrange(1000) for _ in range(200)]
    lengths = [0, 1, 5, 40, 300]
    intervals = [
        (n, start, start + rng.choice(lengths), rng.randrange(999))
        for n, start in enumerate(starts)
    ]
    points = [(n, rng.choice([500, rng.randrange(-20, 1400)])) for n in range(900)]
    expected = []
    for point_id, instant in points:
        choices = [
            choice for _, start, end, choice in intervals if start <= instant <= end
        ]
        expected.append(
            {
                "id": point_id,
                "at": instant,
                "covering": len(choices),
                "best": min(choices, default=None),
            }
        )
    actual_df = find_covering_intervals(
        make_int_df(spark, ["id", "at"], points),
        make_int_df(spark, ["id", "start", "end", "choice"], intervals),
    )
    assert_same_records(records(actual_df), expected)
