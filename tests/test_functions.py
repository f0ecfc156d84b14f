import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import parse_utc
from userlake.functions import dates, salary, text
from userlake.functions.draws import DeterministicRandom


@pytest.fixture
def apply(spark):
    """Provide a helper that applies a column function to each value and returns an input-to-result dict."""

    def evaluate(column_fn, values, data_type="string"):
        column = F.explode(
            F.array(*(F.lit(value).cast(data_type) for value in values))
        ).alias("value")
        results = (
            spark.range(1).select(column).select(column_fn(F.col("value"))).collect()
        )
        return {value: row[0] for value, row in zip(values, results, strict=True)}

    return evaluate


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_default_to_utc_without_explicit_offset(apply, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    expected_utc = {
        "2024-02-29": "2024-02-29T00:00:00",
        " 2024-02-29 23:59:59.123456\n": "2024-02-29T23:59:59.123456",
        "2024-03-10T02:30:00": "2024-03-10T02:30:00",
        "2024-12-31T23:30:00-03:00": "2025-01-01T02:30:00",
        "2024-06-01T10:00:00.5Z": "2024-06-01T10:00:00.5",
        "2024-06-01T10:00": "2024-06-01T10:00:00",
        "2024-06-01T10:00+0530": "2024-06-01T04:30:00",
    }
    actual = apply(
        lambda value: F.unix_micros(dates.parse_timestamp(value)), expected_utc
    )
    assert actual == {
        value: int(parse_utc(instant).timestamp() * 1e6 + 0.5)
        for value, instant in expected_utc.items()
    }


def test_invalid_timestamps_parse_to_null(apply):
    values = [
        "31/12/2024",
        "2023-02-29",
        "2024-01-01T25:00:00",
        "0000-00-00",
        "2024",
        "10:00:00",
        "now",
        "",
        None,
    ]
    assert set(apply(dates.parse_timestamp, values).values()) == {None}


def test_strict_parsing_raises_on_invalid_input_but_allows_null(apply):
    assert (
        apply(
            lambda value: dates.parse_timestamp(value, strict=True),
            [None, "2024-01-01"],
        )[None]
        is None
    )
    with pytest.raises(PySparkException, match="ontem"):
        apply(lambda value: dates.parse_timestamp(value, strict=True), ["ontem"])


def test_tenure_counts_calendar_days(apply):
    expected = {
        "2024-12-31T23:59:59": 1,
        "2024-02-29": 307,
        "2025-01-03": -2,
        "1969-12-31T23:59:59.5": 20090,
    }
    assert (
        apply(
            lambda value: dates.tenure_days(
                dates.parse_utc_date(value), date(2025, 1, 1)
            ),
            expected,
        )
        == expected
    )


def test_tenure_as_of_date_defaults_to_today(apply):
    today = datetime.now(UTC).date()
    assert apply(dates.tenure_days, [today], "date")[today] in {
        0,
        (datetime.now(UTC).date() - today).days,
    }


def test_epoch_seconds_are_formatted_in_utc(apply):
    expected = {
        0: "1970-01-01T00:00:00",
        1710037800: "2024-03-10T02:30:00",
        4102444800: "2100-01-01T00:00:00",
    }
    assert apply(dates.format_epoch_seconds, expected, "long") == expected


def test_clean_name_treats_only_spaces_as_word_boundaries(apply):
    expected = {
        "ana-clara DA silva": "Ana-clara Da Silva",
        "dr. érico  SOUZA": "Dr. Érico  Souza",
        "a\tb": "A\tb",
    }
    assert apply(text.clean_name, expected) == expected


def test_clean_name_uses_unicode_title_case(apply):
    assert apply(text.clean_name, ["ßa ǆo ﬁlipe"]) == {"ßa ǆo ﬁlipe": "Ssa ǅo Filipe"}


def test_clean_email_lowercases_and_mail_address_also_trims(apply):
    assert apply(text.clean_email, [" É@Mail.EXAMPLE"]) == {
        " É@Mail.EXAMPLE": " é@mail.example"
    }
    expected = {" É@Mail.EXAMPLE ": "é@mail.example", "no sign": None}
    assert apply(text.mail_address, expected) == expected


def test_state_code_extracts_two_trailing_uppercase_letters_after_slash(apply):
    expected = {
        "A/RJ/SP": "SP",
        "A/ZZ\n": "ZZ",
        "A": "",
        "A/sp": "",
        "A / SP": "",
        "A/SP ": "",
        None: None,
    }
    assert apply(text.state_code, expected) == expected


def test_folding_strips_composed_and_decomposed_accents(apply):
    assert set(apply(text.fold, ["SÃO JOÃO", "São João", "Sao Joao"]).values()) == {
        "sao joao"
    }
    assert set(
        apply(text.city_name_key, ["Itá/SC", "ITA / sc", "Ita - SC", " Itá "]).values()
    ) == {"ita"}


def test_salary_band_upper_bounds_are_inclusive_and_missing_defaults_to_top_band(apply):
    expected = {
        -1.0: "Baixo",
        3000.0: "Baixo",
        3000.01: "Médio",
        6000.0: "Médio",
        10000.0: "Alto",
    }
    expected |= dict.fromkeys([10000.01, None, math.nan], "Muito Alto")
    assert apply(salary.salary_band, expected, "double") == expected
    with_missing_label = apply(
        lambda amount: salary.salary_band(amount, "?"),
        [None, math.nan, math.inf],
        "double",
    )
    assert list(with_missing_label.values()) == ["?", "?", "Muito Alto"]


def test_format_currency_matches_python_formatting(apply):
    amounts = [1234.5, -7.0, 0.125, 0.375, 2.675, 1e12, 999.995]
    assert apply(salary.format_currency, amounts, "double") == {
        amount: f"R$ {amount:,.2f}" for amount in amounts
    }


def test_random_values_are_uncorrelated_across_salts_and_seeds(spark):
    rng_1 = DeterministicRandom(1, "id")
    rng_2 = DeterministicRandom(2, "id")
    samples = (
        spark.range(40_000)
        .select(rng_1.fraction("a"), rng_1.fraction("b"), rng_2.fraction("a"))
        .toPandas()
    )
    assert samples.min().min() >= 0 and samples.max().max() < 1
    assert samples.mean().tolist() == pytest.approx([0.5] * 3, abs=0.01)
    assert (samples.corr().abs() > 0.03).sum().tolist() == [1, 1, 1]
