"""Property tests: order independence and render/parse round trips."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lograft.functions.grok import compile_pattern
from lograft.operators.devices import latest_table
from lograft.operators.records import format_delimited
from lograft.plans.firewall import OUTPUT_FIELDS, summary_columns

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Changelog values made up for the tests.
VALUES = [None, b'{"familly":"FW"}', b'{"familly":"SRV","x":1}', b'{"familly":', b'{"familly":7}', b'[1]']


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(VALUES)), min_size=1, max_size=12),
       st.integers(0, 1000))
def test_device_table_ignores_row_order(spark, changes, seed):
    rows = [(k.encode(), v, "mapping", 0, i, i) for i, (k, v) in enumerate(changes)]
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    schema = "key binary, value binary, topic string, partition int, offset long, s long"

    def table(rs):
        df = spark.createDataFrame(rs, schema).withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
        return sorted(tuple(r) for r in latest_table(df).collect())

    assert table(rows) == table(shuffled)


FIELD = st.text(alphabet=st.characters(blacklist_characters="|", blacklist_categories=("Cs",)), max_size=8).map(
    lambda s: s.strip(" ") or "x"
)


@SETTINGS
@given(st.lists(FIELD, min_size=10, max_size=10))
def test_rendered_fields_parse_back(spark, fields):
    df = spark.createDataFrame([tuple(fields)], ", ".join(f"{n} string" for n in OUTPUT_FIELDS))
    line = df.select(format_delimited(OUTPUT_FIELDS).alias("line"))
    cols = summary_columns(F.col("line"))
    back = line.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert back["matched"] and [back[n] for n in OUTPUT_FIELDS] == fields


@SETTINGS
@given(st.text(alphabet="ab1[]:. ", max_size=30))
def test_user_pattern_agrees_with_python_regex(spark, line):
    c = compile_pattern("%{W:w}:%{D:d}", {"W": "[ab]+", "D": "[0-9]"}, use_defaults=False)
    row = spark.createDataFrame([(line,)], "line string").select(
        c.matched("line").alias("m"), *[v.alias(k) for k, v in c.columns("line").items()]
    ).first()
    m = re.search(r"([ab]+):([0-9])", line)
    assert row["m"] is (m is not None)
    assert (row["w"], row["d"]) == (m.groups() if m else (None, None))
