"""The pattern compiler: expansion, group numbering and rejected definitions."""

import re

import pytest

from lograft.functions.grok import APP_LOG_PATTERN, PatternError, PatternLibrary, compile_pattern
from lograft.operators.formats import extract, parse_app_log

BASE = "10.1.2.3 2021-03-04T05:06:07.123+02:00 INFO [a.B]:hello"


def test_default_pattern_fields_in_order():
    c = compile_pattern(APP_LOG_PATTERN)
    assert c.fields == ("ipv4", "time", "loglevel", "class", "msg")
    # Only the named fields capture, although LOGLEVEL holds a plain group.
    assert re.compile(c.regex.replace("(?d)", "")).groups == 5


def test_plain_groups_do_not_shift_fields():
    c = compile_pattern("%{A:x}-%{B:y}", {"A": "(a)(b)", "B": "(?<n>c)"}, use_defaults=False)
    m = re.search(c.regex.replace("(?d)", ""), "ab-c")
    assert m.group(c.group("x")) == "ab" and m.group(c.group("y")) == "c"


@pytest.mark.parametrize("defs, pattern", [
    ({"A": "%{MISSING}"}, "%{A:x}"),
    ({"A": "%{B}", "B": "%{A}"}, "%{A:x}"),
    ([("A", "a"), ("A", "b")], "%{A:x}"),
    ({"A": "a"}, "%{A:x} %{A:x}"),
    ({"A": "a"}, "%{NOPE:x}"),
    ({"YEAR": "x"}, "%{YEAR:y}"),
])
def test_bad_definitions_fail_before_any_job(defs, pattern):
    with pytest.raises(PatternError):
        PatternLibrary(defs).compile(pattern)


def test_posix_classes_are_translated():
    c = compile_pattern("%{D:d}", {"D": "[[:digit:]]+"}, use_defaults=False)
    assert re.search(c.regex.replace("(?d)", ""), "ab12").group(1) == "12"


# Application-log edge cases; each line is made up for the test.
CASES = [
    (BASE, ("10.1.2.3", "2021-03-04T05:06:07.123+02:00", "INFO", "[a.B]", "hello")),
    ("x " + BASE, ("10.1.2.3", "2021-03-04T05:06:07.123+02:00", "INFO", "[a.B]", "hello")),
    (BASE.replace("10.1.2.3", "256.1.2.3"), ("56.1.2.3",)),
    (BASE.replace("10.1.2.3", "10.1.2.256"), None),
    (BASE.replace("10.1.2.3", "010.001.2.250"), ("010.001.2.250",)),
    (BASE.replace("INFO", "ERROR"), None),
    (BASE.replace("INFO", "FATAL"), None),
    (BASE.replace("INFO", "warn"), None),
    (BASE.replace("INFO", "Warning"), None),
    (BASE.replace("INFO", "WAR"), ("10.1.2.3",)),
    (BASE.replace("INFO", "WARING"), ("10.1.2.3",)),
    (BASE.replace("INFO", "info"), ("10.1.2.3",)),
    (BASE.replace("+02:00", ""), None),
    (BASE.replace("2021", "2100"), None),
    (BASE.replace("2021-03-04T05:06:07.123+02:00", "2021-3-4 5:06Z"), ("10.1.2.3", "2021-3-4 5:06Z")),
    (BASE.replace("2021-03-04T05:06:07.123+02:00", "2021-03-04T050607Z"), ("10.1.2.3", "2021-03-04T050607Z")),
    (BASE.replace("2021-03-04T05:06:07.123+02:00", "2021-02-31T05:06:60,5Z"), ("10.1.2.3", "2021-02-31T05:06:60,5Z")),
    (BASE.replace("[a.B]:hello", "[a]:hello"), None),
    (BASE.replace("[a.B]:hello", "[a.B]:x [y]:z"), ("10.1.2.3", None, None, "[a.B]:x [y]", "z")),
    (BASE.replace("[a.B]:hello", "[a.B]:"), ("10.1.2.3", None, None, "[a.B]", "")),
    (BASE.replace("[a.B]:hello", "[a.B]: hello"), ("10.1.2.3", None, None, "[a.B]", " hello")),
    (BASE + "\r\nmore", ("10.1.2.3", None, None, "[a.B]", "hello\r")),
    ("", None),
    (None, None),
]


def test_app_log_edge_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i int, line string")
    rows = {r["i"]: r for r in parse_app_log(df).collect()}
    for i, (line, exp) in enumerate(CASES):
        r = rows[i]
        assert r["matched"] is (exp is not None), line
        if exp is None:
            assert r["ipv4"] is None
            continue
        got = (r["ipv4"], r["time"], r["loglevel"], r["class"], r["msg"])
        for g, e in zip(got, exp):
            if e is not None:
                assert g == e, line


def test_long_line_completes(spark):
    line = "10.1.2.3 2021-03-04T05:06:07Z INFO [" + "a" * 100_000 + "]:" + "b" * 100_000
    df = spark.createDataFrame([(line,)], "line string")
    r = parse_app_log(df).collect()[0]
    assert r["matched"] and len(r["msg"]) == 100_000


def test_user_pattern_on_dataframe(spark):
    df = spark.createDataFrame([("x [ID 42 user.err] m:A-b-7 c:z",), ("nothing",)], "line string")
    out = extract(df, "line", r"\[ID %{INT:tag} %{W:fac}\.%{W:sev}\]", {"INT": "[0-9]+", "W": "[a-z]+"}).collect()
    assert (out[0]["tag"], out[0]["fac"], out[0]["sev"], out[0]["matched"]) == ("42", "user", "err", True)
    assert out[1]["matched"] is False and out[1]["tag"] is None
