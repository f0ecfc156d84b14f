from userlake.operators.key_filter import KeyFilter


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = [
        row.id
        for row in KeyFilter(spark.range(20_000), "id")
        .keep(spark.range(200_000), "id")
        .collect()
    ]
    assert sorted(matched_ids)[:20_000] == list(range(20_000))
    assert len(matched_ids) < 20_200
