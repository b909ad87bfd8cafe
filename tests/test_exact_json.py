"""Tests for row images that exceed the limits or precision of Spark's JSON parser. All images are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, parse_json

from rowtide.functions import verbatim
from rowtide.functions.strict_json import (
    canonical,
    is_json,
    to_json_text,
    json_type,
    parse_object,
    with_fields,
)
from rowtide.jobs.archive import LogArchive, verify_restored
from rowtide.jobs.mirror import mirror_tables
from rowtide.model import TOPIC_SCHEMA
from rowtide.operators import changes, evolution
from rowtide.streaming.widening import WideningTable
from tests.builders import make_event, make_df, make_log_df
from tests.comparing import get_physical_plan, collect_sorted_rows

LONG_DIGITS = "1234567890" * 4
DEEPLY_NESTED_JSON = '[{"k":' * 1500 + r'"a\"]\\"' + "}]" * 1500
NUMERIC_JSON_FIELDS = f'"huge":1e400,"long":{LONG_DIGITS},"nested":{{"list":[1E2,"1e2",-0.{LONG_DIGITS}]}}'
VALUES_EXCEEDING_PARSER_LIMITS = {
    "string": f'"{"x" * 20_000_001}"',
    "depth": DEEPLY_NESTED_JSON,
    "number": "7" * 1100,
}


def test_restores_oversized_image_from_archive(spark, tmp_path):
    log_df = make_log_df(
        spark,
        make_event(
            1, 1, 0, after=f'{{"value":{VALUES_EXCEEDING_PARSER_LIMITS["string"]}}}'
        ),
    )
    archive = LogArchive(spark, str(tmp_path))
    archive.export(log_df)
    assert collect_sorted_rows(
        verify_restored(log_df, archive.restore()), "image_bytes"
    ) == [(20_000_013,)]


def test_json_validation_and_serialization_use_whole_stage_codegen(spark):
    texts_df = spark.range(1).select(col("id").cast("string").alias("text"))
    plan = get_physical_plan(
        texts_df.select(is_json("text"), to_json_text(parse_json("text")))
    )
    assert "* Project" in plan and "lambda" not in plan


def test_both_validators_match_python_json_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = Random(1)
    tokens = [
        *'{}[],:"\\\n 0-.e',
        "1",
        '"a"',
        '"b":',
        "true",
        "nul",
        "NaN",
        r'"é"',
        r'"\x"',
        "'a'",
        '"whole":true',
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(5000)}
    for _ in range(2000):
        parts = list('{"a":[1,{"b":-0.5e+3},"c\\"d"],"e":null}')
        parts[rng.randrange(len(parts))] = rng.choice(["", *tokens])
        texts.add("".join(parts))
    validity_columns = is_json("text"), verbatim.is_json("text").isNotNull()
    validated_df = make_df(spark, "text string", zip(texts)).select(
        "text", *validity_columns
    )
    assert [
        row
        for row in collect_sorted_rows(validated_df)
        if row[1:] != (is_valid(row[0]),) * 2
    ] == []


def test_numbers_share_canonical_form_if_and_only_if_equal(spark):
    mantissas = f"0 -0.0 1 10 -12.50 0.001 1.{'0' * 45} {LONG_DIGITS} {LONG_DIGITS}.0 0.{LONG_DIGITS} 1{'0' * 120}".split()
    exponents = ["", "e0", "E+1", "e-3", "e120", "e-400", "e400"]
    numbers = [mantissa + exponent for mantissa in mantissas for exponent in exponents]
    images_df = make_df(
        spark,
        "number string, image string",
        [(number, f'{{"n":{number}}}') for number in numbers],
    )
    values_df = images_df.withColumn("value", parse_object("image")["n"])
    canonical_by_value = {}
    result_df = values_df.select(
        "number", canonical("value"), to_json_text("value"), json_type(col("value"))
    )
    for number, canonical_text, json_text, value_type in collect_sorted_rows(result_df):
        assert (
            Decimal(canonical_text) == Decimal(json_text) == Decimal(number)
            and value_type == "number"
        )
        assert (
            canonical_by_value.setdefault(Decimal(number), canonical_text)
            == canonical_text
        )


def test_typed_fields_parse_scientific_notation(spark):
    images_df = make_df(
        spark,
        "image string",
        [('{"d":1.5E7,"m":1.2345678901234567890123e3,"i":1e2,"s":1e2}',)],
    )
    typed_df = with_fields(
        images_df, "image", "d double, m decimal(30,19), i bigint, s string"
    )
    assert collect_sorted_rows(typed_df, "fields.*") == [
        (1.5e7, Decimal("1234.5678901234567890123"), None, None)
    ]


def test_detects_last_digit_change_and_ignores_number_formatting(spark):
    original = f'{{"n":{LONG_DIGITS},"in":[1e2]}}'
    reformatted = f'{{"n":{LONG_DIGITS}.0,"in":[100]}}'
    changed = f'{{"n":{LONG_DIGITS[:-1]}1,"in":[100]}}'
    renamed = f'{{"m":{LONG_DIGITS},"out":[10e1]}}'
    log_df = make_log_df(
        spark,
        make_event(1, 1, 1, "INSERT", original),
        make_event(2, 1, 2, "UPDATE", reformatted, before_data=reformatted),
        make_event(3, 1, 3, "UPDATE", changed, before_data=changed),
        make_event(4, 1, 4, "UPDATE", renamed),
    )
    audit_trail_df = changes.build_audit_trail(log_df).where("id IN (2, 3)")
    assert collect_sorted_rows(
        audit_trail_df, "id", "field_name", "old_value", "new_value"
    ) == [(3, "n", LONG_DIGITS, f"{LONG_DIGITS[:-1]}1")]
    assert collect_sorted_rows(
        changes.suppress_noop_changes(log_df), "id", "n_suppressed"
    ) == [(1, 1), (3, 0), (4, 0)]
    assert collect_sorted_rows(
        changes.check_image_chain(log_df), "id", "mismatched_fields"
    ) == [(3, "n")]
    assert collect_sorted_rows(
        evolution.detect_renames(log_df).where("is_rename"), "old_name", "new_name"
    ) == [("in", "out")]


def test_typed_replicas_store_unrepresentable_values_as_strings(spark, tmp_path):
    log_df = make_log_df(
        spark,
        make_event(
            1,
            1,
            0,
            after=f'{{"deep":{DEEPLY_NESTED_JSON},{NUMERIC_JSON_FIELDS},"small":2.5E-3}}',
        ),
    )
    mirror_tables(log_df, f"{tmp_path}/mirror")
    expected_nested = f'{{"list":[100,"1e2",-0.{LONG_DIGITS[:-1]}]}}'
    [(deep_json, *numbers)] = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mirror/tables/items").drop("batch_no")
    )
    assert numbers == ["1e400", LONG_DIGITS, expected_nested, Decimal("0.0025")]
    assert deep_json == DEEPLY_NESTED_JSON
    widening_table = WideningTable(spark, f"{tmp_path}/widening", "items")
    widening_table.advance(log_df, 0)
    assert collect_sorted_rows(widening_table.read(), "huge", "long") == [
        ("1e400", LONG_DIGITS)
    ]
