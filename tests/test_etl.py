"""Tests for the jobs that ingest API responses. All response bodies, including malformed ones, are synthetic."""

import json
import logging
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    with_failing_column,
    get_file_mtimes,
    create_input_df,
    raw_user,
    collect_sorted_rows,
    interrupt_next_call,
    parse_utc,
)
from userlake.plans import current_users, etl
from userlake.plans.dashboard import publish_response_dashboard
from userlake.plans.inferred_etl import MAX_FIELDS, run_inferred_etl
from userlake.quality.responses import schema_profile
from userlake.registry import QUERIES
from userlake.sources.api_json import (
    extract_records,
    parse_responses,
    rejected_responses,
)

AS_OF = date(2025, 1, 1)


def responses(spark, *bodies, status=200, fetched_at=parse_utc("2024-12-01")):
    payloads = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return create_input_df(
        spark,
        "api_responses",
        [(i, fetched_at, status, payload) for i, payload in enumerate(payloads)],
    )


def test_accepts_only_strict_json_arrays_of_objects(spark):
    invalid_bodies = [
        "[{}]]",
        "[{}][]",
        "[{}],1",
        "[{}],0]",
        "[{},]",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":01}]',
    ]
    invalid_bodies += ['["{}"]', "{}", " "]
    invalid_bodies += [
        '[{}],[{"id":0}]',
        "[{}, null]",
        "[{}, []]",
        '[{}, ""]',
        "[{}, 1]",
        '[{"a":"\n"}]',
        '[{"id":1}',
        "null",
    ]
    # Padding makes the bodies long enough to trigger the fallback parse, which bypasses the parser's limits.
    invalid_bodies += [" " * 2000 + body for body in invalid_bodies]

    def get_rejected(*bodies, status=200):
        return rejected_responses(
            parse_responses(responses(spark, *bodies, status=status))
        ).select("body", "reason")

    assert sorted(
        get_rejected(*invalid_bodies, " [ ] ", "\n[{}]\n").collect()
    ) == sorted((body, "bad_body") for body in invalid_bodies)
    assert get_rejected("[]", status=None).first().reason == "no_answer"
    assert get_rejected("[]", status=503).first().reason == "http_error"


def test_valid_bodies_exceeding_parser_limits_preserve_records_and_types(spark):
    oversized_fields = [
        '"x":' + "9" * 1200,
        '"nome":' + "[" * 1100 + "]" * 1100,
        f'"{"k" * 60_000}":1',
    ]
    oversized_fields.append(f'"nome":"{"n" * 21_000_000}"')
    responses_df = responses(
        spark,
        *(
            f'[{{"id":1,{field}}},{{"id":"2","nome":3,"salario":4}}]'
            for field in oversized_fields
        ),
    )
    actual = collect_sorted_rows(
        extract_records(responses_df).select("id", F.length("nome"), "salario")
    )
    assert (
        actual
        == [(1, 21_000_000, None)] + [(1, None, None)] * 3 + [(None, None, 4.0)] * 4
    )
    with pytest.raises(PySparkException, match="too large for the JSON parser"):
        extract_records(responses(spark, [{"é" * 60_000: 1}])).collect()


@pytest.mark.parametrize(
    "job",
    [
        etl.run_etl,
        etl.ingest_responses,
        run_inferred_etl,
        current_users.merge_responses,
        publish_response_dashboard,
    ],
)
def test_job_evaluates_each_body_once(spark, lake, job):
    eval_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda body: eval_count.add(1) or body).asNondeterministic()
    responses_df = responses(spark, [{"id": 1}], "cut [").repartition(
        spark.sparkContext.defaultParallelism
    )
    job(responses_df.withColumn("body", counting_udf("body")), lake)
    assert eval_count.value == 2


def test_numeric_type_follows_json_literal_format(spark):
    literals = [
        "7",
        "7.0",
        "7e0",
        str(2**63 - 1),
        str(2**63),
        "1" + "0" * 45,
        "1" + "0" * 20 + ".0",
    ]
    responses_df = responses(
        spark,
        "["
        + ",".join(f'{{"id":{literal},"salario":{literal}}}' for literal in literals)
        + "]",
    )
    records = extract_records(responses_df).orderBy("pos").collect()
    assert [row.id for row in records] == [7, None, None, 2**63 - 1, None, None, None]
    assert [row.salario for row in records] == [float(literal) for literal in literals]
    profile = schema_profile(responses_df).filter("field_name = 'id'")
    assert dict(profile.select("json_type", "n_values").collect()) == {
        "integer": 4,
        "float": 3,
    }


def test_etl_overwrites_stage_and_logs_record_count(spark, lake, caplog):
    caplog.set_level(logging.INFO, "userlake")
    etl.run_etl(responses(spark, [{"id": 1}, {"id": 2}], "cut ["), lake, "gold", AS_OF)
    assert "extracted 2 records" in caplog.text
    assert lake.read(etl.REJECTED_RESPONSES).select("body", "reason").collect() == [
        ("cut [", "bad_body")
    ]
    etl.run_etl(responses(spark, [{"id": 3}]), lake, "gold", AS_OF)
    assert lake.read("gold").select("id").collect() == [(3,)]
    assert lake.read(etl.REJECTED_RESPONSES).isEmpty()


def test_aborted_and_failed_runs_leave_silver_unchanged(spark, lake):
    etl.run_etl(responses(spark, [{"id": 1}]), lake, strict=True)
    mtimes_before = get_file_mtimes(lake.location("silver"))
    with pytest.raises(etl.RejectedResponsesError):
        etl.run_etl(
            responses(spark, [{"id": 2}], {"detail": "later"}), lake, strict=True
        )
    with pytest.raises(Exception, match="planned failure"):
        etl.run_etl(with_failing_column(responses(spark, [{"id": 2}]), "body"), lake)
    assert get_file_mtimes(lake.location("silver")) == mtimes_before


@pytest.mark.parametrize(
    "step", ["quarantine_responses", "load_records", "register_silver"]
)
def test_end_to_end_job_recovers_from_interruption_after_any_step(
    spark, lake, monkeypatch, step
):
    responses_df = responses(
        spark,
        [{"id": 1, "email": "A@b.test", "cidade": "X/SP", "salario": 10}] * 2,
        [{}],
    )
    interrupt_next_call(monkeypatch, etl, step, after=True)
    with pytest.raises(InterruptedError):
        etl.run_api_to_catalog(responses_df, lake, step)
    assert not lake.exists(etl.SILVER_SUMMARY)
    etl.run_api_to_catalog(responses_df, lake, step)
    assert collect_sorted_rows(lake.read(etl.SILVER_SUMMARY)) == [
        ("", "Muito Alto", 1, 0, 0, None),
        ("SP", "Baixo", 2, 1, 1, 10.0),
    ]
    assert spark.table(f"{step}.users_silver").count() == 3


def test_inferred_schema_etl_extends_declared_schema_output(spark, data_dir):
    declared_df = QUERIES["silver_etl"](spark, data_dir)
    inferred_df = QUERIES["silver_etl_inferred_schema"](spark, data_dir)
    assert len(inferred_df.columns) > len(declared_df.columns)
    assert collect_sorted_rows(
        inferred_df.select(declared_df.columns)
    ) == collect_sorted_rows(declared_df)


def test_schema_inference_uses_majority_type_without_data_loss(spark, lake):
    responses_df = responses(
        spark,
        [
            {
                "id": 1,
                "nome": "ana",
                "Nome": "x",
                "estado": "y",
                "a.b `c`": 1,
                "": True,
                "tags": ["a", 2],
                "void": None,
            }
        ],
        [
            {"id": 2, "salario": 10, "a.b `c`": 1.5, "perfil": {"k": {"deep": 1}}},
            {"id": "u-3", "salario": "7,5"},
        ],
    )
    silver = run_inferred_etl(responses_df, lake, as_of=AS_OF).orderBy(
        "response_id", "pos"
    )
    expected_types = {
        "id": "bigint",
        "a.b `c`": "double",
        "_2": "boolean",
        "tags": "array<string>",
        "void": "string",
    }
    assert expected_types.items() <= dict(silver.dtypes).items()
    first, second, third = silver.collect()
    assert (first.nome, first.Nome_2, first.estado_2) == ("Ana", "x", "y")
    assert (first.tags, first.unfit_values) == (["a", "2"], None)
    assert (second.faixa_salario, second.perfil.k.deep) == ("Baixo", 1)
    assert (third.id, json.loads(third.unfit_values)) == (
        None,
        {"id": "u-3", "salario": "7,5"},
    )


def test_handles_field_names_that_collide_with_internal_columns(spark, lake):
    silver = run_inferred_etl(
        responses(spark, [{"values": 1, "types": 2, "unfit": 3, "pos": 4, "stage": 5}]),
        lake,
    )
    assert silver.select("values", "types", "unfit", "pos_2", "stage_2").collect() == [
        (1, 2, 3, 4, 5)
    ]


def test_schema_inference_keeps_rare_fields_up_to_field_limit(spark, lake):
    common_fields = {f"field_{i}": i for i in range(510)}
    silver = run_inferred_etl(
        responses(spark, [common_fields, common_fields | {"id": 1, "rare": 2}]), lake
    ).orderBy("pos")
    assert silver.select("id", "rare", "field_509", "unfit_values").collect()[1] == (
        1,
        2,
        509,
        None,
    )
    with pytest.raises(ValueError, match="different fields"):
        run_inferred_etl(
            responses(spark, [{"by_key": dict.fromkeys(range(MAX_FIELDS), 1)}]), lake
        )


def test_infers_nested_field_types(spark, lake):
    first_record = {
        "p": {"age": 3, "a `b`": [{"x": 1}], "mixed": 1, "1e3": True},
        "n": [1],
        "none": {},
        "k": {"a": 1, "A": 2},
    }
    silver = run_inferred_etl(
        responses(
            spark, [first_record, {"p": {"mixed": "x", "OBJECT<": None}, "n": [2.5]}]
        ),
        lake,
    )
    nested_type = "struct<1e3:boolean,OBJECT<:string,a `b`:array<struct<x:bigint>>,age:bigint,mixed:string>"
    expected_types = {
        "p": nested_type,
        "n": "array<double>",
        "none": "map<string,string>",
        "k": "map<string,string>",
    }
    assert expected_types.items() <= dict(silver.dtypes).items()
    assert silver.orderBy("pos").select(*expected_types).first() == (
        (True, None, [(1,)], 3, "1"),
        [1],
        {},
        {"a": "1", "A": "2"},
    )


def test_response_dashboard_logs_rejections_and_requires_records(spark, lake, caplog):
    assert publish_response_dashboard(responses(spark, [], "cut ["), lake) is None
    assert (
        "1 responses were rejected" in caplog.text
        and "there is no dashboard" in caplog.text
    )
    responses_df = responses(
        spark,
        [
            {"nome": "ANA", "data_cadastro": date_str}
            for date_str in ("2024-03-01", "", None)
        ],
        "cut [",
    )
    detail = publish_response_dashboard(responses_df, lake, strict_dates=True).detail
    assert collect_sorted_rows(detail.select("nome", "mes_cadastro")) == [
        ("ANA", "2024-03"),
        ("ANA", None),
        ("ANA", None),
    ]


def test_merge_responses_is_idempotent(spark, lake):
    existing_users = [
        raw_user(1),
        raw_user(2, fetched_at=parse_utc("2024-12-24")),
        *map(raw_user, range(10, 40)),
    ]
    responses_df = responses(
        spark,
        [{"id": 1, "nome": "New"}, {"id": 2}, {"id": 3}, {"nome": "Nobody"}],
        "broken",
    )
    merge_results = []
    for _ in range(2):
        current_users.seed_current_users(
            create_input_df(spark, "raw_users", existing_users), lake
        )
        merge_results.append(
            sorted(current_users.merge_responses(responses_df, lake).collect())
        )
    assert [row.action for row in merge_results[0]] == [
        "updated",
        "stale",
        "inserted",
    ] + ["kept"] * 30
    assert [row.action for row in merge_results[1]] == [
        "updated",
        "stale",
        "updated",
    ] + ["kept"] * 30
    assert [row[:-1] for row in merge_results[0]] == [
        row[:-1] for row in merge_results[1]
    ]
    assert lake.read(current_users.RECORDS_WITHOUT_ID).select("nome").collect() == [
        ("Nobody",)
    ]
    assert lake.read(etl.REJECTED_RESPONSES).count() == 1
