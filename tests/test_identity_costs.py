"""Shuffle cost test: identity resolution must not reshuffle the records at every step."""

from tests.costs import generate_accounts_with_duplicates, measured
from userlake.registry import QUERIES


def test_identity_resolution_bounds_shuffled_rows_per_record(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    generate_accounts_with_duplicates(spark, 5000, 50).write.parquet(
        str(tmp_path / "raw_users.parquet")
    )
    with measured(spark, tmp_path) as metrics:
        resolved = QUERIES["user_identity_resolution"](spark, str(tmp_path)).collect()
    expected = [(i, i % 5000, f"user{i % 5000}@mail.example") for i in range(5050)]
    assert sorted((row.id, row.person_id, row.email) for row in resolved) == expected
    assert metrics.shuffled_rows < 12 * 5050
