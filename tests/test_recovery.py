from linernotes.operators.ordering import add_row_numbers
from linernotes.scratch import checkpoint_with_count
from tests.cluster import losing_executors


def test_counts_and_row_numbers_stay_exact_after_shuffle_recomputation(
    spark, many_partitions
):
    with losing_executors(spark) as injected_failures:
        checkpointed_df, count = checkpoint_with_count(
            spark.range(400_000).selectExpr("id % 50000 AS key").distinct()
        )
        numbered_df, last_row_id = add_row_numbers(
            checkpointed_df, ["key"], "number", after=-1
        )
        mismatch_count = numbered_df.where("key != number").count()
    assert injected_failures and (count, last_row_id, mismatch_count) == (
        50_000,
        49_999,
        0,
    )
