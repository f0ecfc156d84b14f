"""Check that the match keys for duplicate sign-ups are generated and used within a task, without a shuffle."""

import random

from tests.costs import measured, generate_raw_records
from tests.support import edit_distance, create_input_df, raw_user
from userlake.matching.double_signups import find_duplicate_signups


def test_common_given_name_does_not_increase_shuffle_size(spark, tmp_path):
    records = generate_raw_records(
        spark,
        3030,
        nome="concat('Maria Aparecida ', left(md5(string(record_id % 3000)), 12))",
    )
    with measured(spark, tmp_path) as metrics:
        matches = find_duplicate_signups(records).collect()
    assert sorted(matches) == [(3000 + i, i, 1) for i in range(30)]
    assert metrics.shuffled_rows < 3 * 3030


def test_single_task_results_match_brute_force(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("aé🌻", k=rng.randint(1, 8))) for _ in range(300)]
    expected = []
    for user_id, name in enumerate(names):
        if earlier_matches := [
            other_id
            for other_id in range(user_id)
            if edit_distance(name, names[other_id]) <= 1
        ]:
            expected.append((user_id, earlier_matches[0], len(earlier_matches)))
    records = create_input_df(
        spark,
        "raw_users",
        [raw_user(user_id, nome=name) for user_id, name in enumerate(names)],
    )
    assert sorted(find_duplicate_signups(records).collect()) == expected
