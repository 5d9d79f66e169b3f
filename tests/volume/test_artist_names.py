from linernotes.quality.artist_names import find_single_edit_pairs
from tests.cluster import count_shuffled_rows, stored_steps


def test_names_are_not_shuffled_once_per_pattern(spark):
    names = spark.range(500).selectExpr(
        "CASE id WHEN 0 THEN 'act' WHEN 1 THEN 'acts' ELSE md5(string(id)) END AS name"
    )
    with stored_steps(spark) as steps:
        pairs = find_single_edit_pairs(names)
    assert [(row.a.name, row.b.name) for row in pairs.collect()] == [("act", "acts")]
    assert sum(count_shuffled_rows(step, "name") for step in (*steps, pairs)) < 3 * 500
