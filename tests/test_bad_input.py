"""Text that is not quite what it claims to be is set aside and never stops a job."""

import pytest
from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.functions.text import json_object
from lograft.operators.devices import classify_changes

# All texts here are made up for the tests.
NOT_ONE_OBJECT = [
    '{"program":"x"} trailing', '{"program":"x"}{"program":"y"}', "{'program':'x'}", '{"priority":NaN}', '{"program":"x"}]{"a":1}',
    '{"program":"x"}}', '{"program":"x"},{"a":1}', '{"program":"x"},null', "[1]", '"x"', "{", "",
]


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_only_one_json_object_passes(spark, text):
    row = spark.createDataFrame([(text,)], "line string").select(
        json_object("line").isNotNull().alias("one"), L.envelope_columns("line")["corrupt"].alias("corrupt")
    ).first()
    assert (row.one, row.corrupt) == (False, True)


def test_an_object_with_space_around_it_passes(spark):
    df = spark.createDataFrame([(' {"program":"x"}\n',)], "line string")
    assert df.select(L.envelope_columns("line")["program"]).first()[0] == "x"


def test_changes_with_trailing_text_are_skipped(spark):
    rows = [(b"10.0.0.1", b'{"familly":"FW"}{"familly":"X"}', "mapping", 0, 1)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert classify_changes(df.withColumn("timestamp", F.current_timestamp())).first().reason == "bad_json"


def test_control_characters_in_a_time_field_give_null(spark):
    df = spark.createDataFrame([("\u0001".join("1234567"),), ("\u0001".join("123456789ab"),)], "t string")
    for time in (L.ISO_TIME, L.DAY_TIME):
        assert [r[0] for r in df.select(time.instant("t", F.current_timestamp())).collect()] == [None, None]
