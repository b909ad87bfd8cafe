import json
import math
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import struct

from rowtide.functions.images import content_id, row_image, row_key
from rowtide.functions.instants import (
    HOUR,
    floor_to,
    format_rfc3339,
    parse_rfc3339,
    utc,
    utc_date,
)
from rowtide.functions.strict_json import is_json, is_json_object, with_fields
from rowtide.storage.folders import encode_folder_name
from tests.builders import make_df
from tests.comparing import collect_sorted_rows


def evaluate_column(spark, data_type, inputs, column):
    return dict(
        collect_sorted_rows(
            make_df(spark, f"x {data_type}", [(value,) for value in inputs]).select(
                "x", column
            )
        )
    )


def test_json_validation_requires_exactly_one_complete_value(spark):
    objects = ['{"a":1}', ' {"a":[]}\n', "{}", '{"a":1,"a":2}']
    non_objects = ["null", "17", '"text"', "[{}]"]
    # Deliberately malformed, each in a way that one of Spark's built-in JSON functions accepts.
    malformed = [
        None,
        "",
        " ",
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":',
    ]
    texts = objects + non_objects + malformed
    assert evaluate_column(spark, "string", texts, is_json("x")) == {
        text: text not in malformed for text in texts
    }
    assert evaluate_column(spark, "string", texts, is_json_object("x")) == {
        text: text in objects for text in texts
    }


def test_field_with_type_mismatch_is_null(spark):
    expected = {
        '{"n":1,"s":"1","b":true}': (1, "1", True),
        '{"n":"1","s":1,"b":"true"}': (None, None, None),
        '{"n":1.0,"s":{"a":1},"b":1}': (None, None, None),
        '{"n":9223372036854775808,"s":"null","B":true}': (None, "null", None),
    }
    images_df = make_df(spark, "image string", [(image,) for image in expected])
    decoded_rows = collect_sorted_rows(
        with_fields(images_df, "image", "n bigint, s string, b boolean"),
        "image",
        "fields.*",
    )
    assert {image: tuple(values) for image, *values in decoded_rows} == expected


def test_row_images_preserve_values_and_sort_keys_recursively(spark):
    schema = """
        z bigint, `a.b` string, money decimal(30,10), raw binary, day date, at timestamp,
        nested struct<y: string, x: array<struct<q: int, p: boolean>>>, tags map<string,string>
    """
    nested = {"y": None, "x": [{"q": 1, "p": None}, None]}
    amount = Decimal("12345678901234567890.0123456789")
    timestamp = utc("2024-01-05 10:00:00.000001")
    df = make_df(
        spark,
        schema,
        [
            (
                2**62,
                'é"\n',
                amount,
                b"\0\xff",
                date(2024, 2, 29),
                timestamp,
                nested,
                [("k", "v")],
            ),
            {},
        ],
    )
    images_df = df.select(row_image(df.schema).alias("image"))
    assert collect_sorted_rows(
        with_fields(images_df, "image", schema), "fields.*"
    ) == collect_sorted_rows(df)
    for (image,) in collect_sorted_rows(images_df):
        assert json.dumps(json.loads(image)) == json.dumps(
            json.loads(image), sort_keys=True
        )
        assert len(json.loads(image)) == len(df.columns)


def test_nan_round_trips_as_json_string(spark):
    df = make_df(spark, "score double", [(math.nan,)])
    images_df = df.select(row_image(df.schema).alias("image"))
    [(image, score)] = collect_sorted_rows(
        with_fields(images_df, "image", df.schema), "image", "fields.score"
    )
    assert image == '{"score":"NaN"}' and math.isnan(score)


def test_row_key_preserves_primary_key_column_order(spark):
    assert collect_sorted_rows(
        make_df(spark, "a int, b string", [(7, "x")]).select(row_key(["b", "a"]))
    ) == [('{"b":"x","a":7}',)]


def test_content_ids_distinguish_null_from_empty_and_respect_column_boundaries(spark):
    df = make_df(
        spark,
        "a string, b string",
        [(None, ""), ("", None), ("", ""), ("ab", "c"), ("a", "bc")],
    )
    ids = {row[0] for row in collect_sorted_rows(df.select(content_id("a", "b")))}
    assert len(ids) == 5
    assert {tuple(map(len, text.split("-"))) for text in ids} == {(8, 4, 4, 4, 12)}


def test_parses_only_valid_rfc3339_timestamps(spark):
    valid = {
        "2024-01-29T02:00:00.25+02:00": utc("2024-01-29 00:00:00.25"),
        "2024-01-28T23:41:07.123456789Z": utc("2024-01-28 23:41:07.123456"),
        "2024-01-01T00:00:00-23:59": utc("2024-01-01 23:59"),
    }
    invalid = [
        "",
        "2024",
        "2024-02-30T08:00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00",
    ]
    invalid += [text + "\n" for text in valid]
    assert evaluate_column(
        spark, "string", [*valid, *invalid], parse_rfc3339("x")
    ) == valid | dict.fromkeys(invalid)


def test_rfc3339_format_omits_trailing_zeros(spark):
    texts = [
        "2024-01-05T10:00:10Z",
        "2024-03-10T02:30:00.12Z",
        "1969-12-31T23:59:59.000001Z",
    ]
    expected = {utc(text[:-1]): text for text in texts}
    assert (
        evaluate_column(spark, "timestamp", expected, format_rfc3339("x")) == expected
    )


def test_truncates_pre_epoch_timestamps_in_utc(spark):
    timestamp = utc("1969-12-31 23:59:59")
    hour_and_day = struct(floor_to("x", HOUR).alias("hour"), utc_date("x").alias("day"))
    expected = {"hour": utc("1969-12-31 23:00"), "day": timestamp.date()}
    assert evaluate_column(spark, "timestamp", [timestamp], hour_and_day) == {
        timestamp: expected
    }


def test_folder_names_are_safe_and_distinct():
    names = ["orders", "Orders", "", "-", "..", "a/b", "_hidden", "a-2f-b"]
    folders = [encode_folder_name(name) for name in names]
    assert folders[0] == "orders"
    assert len({folder.lower() for folder in folders}) == len(names)
    assert not any("/" in folder or folder.startswith(("_", ".")) for folder in folders)
