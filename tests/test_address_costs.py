"""Check that counting shared addresses scales by adding tasks rather than increasing task size."""

from tests.costs import measured, generate_raw_records
from userlake.matching.addresses import find_shared_addresses


def test_address_count_has_bounded_task_size(spark, tmp_path, set_conf):
    set_conf("spark.userlake.taskRows", "3000")
    email_expr = (
        "concat(if(record_id < 10000, 'U', 'u'), record_id % 10000, '@mail.example')"
    )
    records = generate_raw_records(
        spark, 30_000, id="record_id % 20000", email=email_expr
    )
    with measured(spark, tmp_path) as metrics:
        shared_addresses = find_shared_addresses(
            records.union(records.filter("record_id < 500"))
        ).collect()
    assert sorted(shared_addresses) == sorted(
        (f"u{i}@mail.example", 2, i, 3, 2) for i in range(10_000)
    )
    assert metrics.most_rows_in_a_task < 1500
