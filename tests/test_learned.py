"""Jobs whose output is learned: template clustering and the device classifier."""

import os
import re

from pyspark.sql import functions as F

from lograft.plans import classifier
from lograft.plans.clustering import HEX_TOKEN, IPV4_TOKEN, NUMBER_TOKEN, WILDCARD, learn_templates


def brute_templates(rows, max_constants=8, share=0.05):
    def premask(m):
        m = re.sub(IPV4_TOKEN, "<ip>", m)
        m = re.sub(HEX_TOKEN, "<h>", m)
        return re.sub(NUMBER_TOKEN, "<n>", m)

    toks = [(t, premask(m or "").split(" ")) for t, m in rows]
    shapes = {}
    for t, tk in toks:
        shapes.setdefault((t, len(tk), tk[0]), []).append(tk)
    var = {}
    for key, members in shapes.items():
        for i in range(key[1]):
            d = len({tk[i] for tk in members})
            var[(key, i)] = d > max_constants and d > len(members) * share
    out = []
    for t, tk in toks:
        key = (t, len(tk), tk[0])
        out.append(" ".join(WILDCARD if var[(key, i)] else x for i, x in enumerate(tk)))
    return out


def test_templates_match_brute_force(spark):
    # Messages made up for the test: one varying position and one constant.
    rows = [("a", f"job {i} done on node{i % 3}") for i in range(40)]
    rows += [("a", f"login by user{chr(97 + i % 20)}") for i in range(40)]
    rows += [("a", "static line"), ("a", None), ("b", "job 7 done on node1"), ("a", "x 0x1f2e3d4c5b")]
    df = spark.createDataFrame(rows, "topic string, message string")
    got = sorted(r.template for r in learn_templates(df).collect())
    assert got == sorted(brute_templates(rows))
    assert "login by <*>" in got and "job <n> done on node0" in got


def test_classifier_beats_majority_on_held_out_devices(spark, data_root):
    rows = classifier.labelled_hosts(spark, os.path.join(data_root, "sf0.1"))
    known = rows.where(F.col("label").isNotNull()).cache()
    train, test = known.randomSplit([0.7, 0.3], seed=7)
    model = classifier.train(train)
    pred = classifier.predict(model, test).join(test.select("host", "label"), "host").collect()
    accuracy = sum(r.predicted_type == r.label for r in pred) / len(pred)
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    assert accuracy > max(counts) / sum(counts)
