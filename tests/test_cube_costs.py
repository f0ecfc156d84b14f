"""Check that the state and salary band cube scales by adding tasks rather than increasing task size."""

from tests.costs import measured, generate_raw_records
from userlake.reports.salaries import state_band_cube


def test_distinct_user_count_has_bounded_task_size(spark, tmp_path, set_conf):
    set_conf("spark.userlake.taskRows", "4000")
    records = generate_raw_records(
        spark,
        30_000,
        id="record_id % 20000",
        salario="if(record_id < 20000, 1000D, 4000D)",
    )
    with measured(spark, tmp_path) as metrics:
        cube = state_band_cube(records).collect()
    expected_bands = [
        ("ALL", 30_000, 20_000, 2000.0, 1000.0, 4000.0),
        ("Baixo", 20_000, 20_000, 1000.0, 1000.0, 1000.0),
        ("Médio", 10_000, 10_000, 4000.0, 4000.0, 4000.0),
    ]
    assert sorted(cube) == [
        (state, *band) for state in ("ALL", "SP") for band in expected_bands
    ]
    assert metrics.most_rows_in_a_task < 1500
