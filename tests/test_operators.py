"""Check the generic operators against brute force on skewed data, where one key has at least a third of the rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from linernotes.operators import asof, graphs, quantiles
from linernotes.operators.columns import create_empty_df, create_small_df
from linernotes.operators.joins import tiled_join
from linernotes.operators.ordering import MIN, SUM, OrderedGroups, add_row_numbers
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(count, seed):
    """Generate rows with a skewed key, a unique number and a low-cardinality value with many ties."""
    rng = random.Random(seed)
    keys = rng.choices("hhhhhabcdefg", k=count)
    return [
        (key, number, rng.randrange(25))
        for key, number in zip(keys, rng.sample(range(10**12), count))
    ]


@pytest.fixture(scope="module")
def rows():
    return generate_skewed_rows(400, seed=1)


@pytest.fixture
def table(spark, rows):
    return create_small_df(spark, rows, "key string, number bigint, value bigint")


def test_row_numbers_are_ordered_and_consecutive(table, rows):
    numbered_df, last_row_id = add_row_numbers(table, ["number"], "row_id", after=10)
    sorted_rows = sorted(rows, key=lambda row: row[1])
    assert to_sorted_tuples(numbered_df) == sorted(
        (*row, row_id) for row_id, row in enumerate(sorted_rows, 11)
    )
    assert last_row_id == 410


def test_add_row_numbers_preserves_offset_for_empty_input(spark):
    numbered_df, last_row_id = add_row_numbers(
        create_empty_df(spark, "number bigint"), ["number"], "row_id", after=10
    )
    assert (numbered_df.count(), last_row_id) == (0, 10)


def test_running_aggregates_carry_across_slices(table, rows):
    groups = OrderedGroups.of(table, ["key"], ["number"])
    result_df = (
        groups.before("sum", SUM, F.col("value")).after("min", MIN, F.col("value")).rows
    )

    def compute_expected(key, number, value):
        preceding = [v for k, n, v in rows if k == key and n < number]
        following = [v for k, n, v in rows if k == key and n > number]
        return key, number, value, sum(preceding), min(following, default=None)

    assert to_sorted_tuples(result_df) == sorted(compute_expected(*row) for row in rows)
    assert groups.sliced.where("key = 'h'").select("_slice").distinct().count() > 2


def test_medians_and_quartiles_are_exact(table, rows):
    values_by_key = {
        key: sorted(value for k, _, value in rows if k == key)
        for key, _, _ in sorted(rows)
    }
    assert to_sorted_tuples(
        quantiles.compute_medians(table, ["key"], "value", "median")
    ) == [(key, statistics.median(values)) for key, values in values_by_key.items()]
    assert to_sorted_tuples(quantiles.compute_quartiles(table, ["key"], "value")) == [
        (key, values[(len(values) - 1) // 4], values[(3 * len(values) - 1) // 4])
        for key, values in values_by_key.items()
    ]


def test_asof_join_matches_nearest_event_backward_and_forward(spark, table, rows):
    events = generate_skewed_rows(60, seed=2)
    events_df = create_small_df(spark, events, "key string, event_no bigint, at bigint")

    def collect_matches(join_fn):
        joined_df = join_fn(table, events_df, "key", F.col("value"), ["at", "event_no"])
        return {
            row.number: row.event and tuple(row.event) for row in joined_df.collect()
        }

    def compute_expected(agg_fn, predicate):
        return {
            number: agg_fn(
                [
                    (event_time, n)
                    for k, n, event_time in events
                    if k == key and predicate(event_time, row_time)
                ],
                default=None,
            )
            for key, number, row_time in rows
        }

    assert collect_matches(asof.with_latest_event) == compute_expected(max, int.__le__)
    assert collect_matches(asof.with_next_event) == compute_expected(min, int.__ge__)


@pytest.mark.parametrize(
    ("how", "larger_side"), [("inner", "left"), ("left", "left"), ("left", "right")]
)
def test_tiled_join_matches_plain_join_and_splits_hot_key_across_partitions(
    spark, table, how, larger_side
):
    small_df = create_small_df(
        spark,
        [*generate_skewed_rows(12, seed=3), ("z", 1, 1)],
        "key string, other bigint, extra bigint",
    )
    left_df, right_df = (
        (table, small_df) if larger_side == "left" else (small_df, table)
    )
    joined_df = tiled_join(left_df, right_df, "key", how, tile_rows=2)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key", how)
    )
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 'h'")
        .select("task")
        .distinct()
        .count()
        > 2
    )


def test_connected_components_converge_on_path_requiring_many_iterations(
    spark, configure
):
    configure(**{"spark.sql.adaptive.coalescePartitions.enabled": True})
    edges_df = graphs.symmetrize_edges(
        spark.range(20_000)
        .where("id != 100")
        .selectExpr("id AS node", "id + 1 AS partner")
    )
    components = graphs.connected_groups(
        spark.range(20_002).toDF("node"), edges_df
    ).groupBy("group")
    assert to_sorted_tuples(
        components.agg(F.min("node"), F.count("node")).drop("group")
    ) == [(0, 101), (101, 19_900), (20_001, 1)]
