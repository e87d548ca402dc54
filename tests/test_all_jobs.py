"""Every job runs over the table copy with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from lograft.plans import access, applog, classifier, clustering, devices, events, firewall, records, shipper, syslog, windowed

MODULES = (access, applog, classifier, clustering, devices, events, firewall, records, shipper, syslog, windowed)


def jobs():
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_defaulted = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if params[:2] == ["spark", "folder"] and rest_defaulted:
                out[f"{m.__name__.rsplit('.', 1)[1]}.{name}"] = fn
    return out


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_survives_dirty_rows(spark, data_root, name):
    fn = jobs()[name]
    df = fn(spark, os.path.join(data_root, "odd"))
    assert df.count() >= 0
