"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import importlib
import os

import pytest

from compare import assert_same

MODULES = ["fare_windows", "cards", "rides", "two_streams", "words", "lateness", "triggers", "drivers", "ingest",
           "dispatch", "demand", "card_risk"]
FUNCTION_FOR = {"INTERVAL_PAIRS_SQL": "interval_pairs"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, FUNCTION_FOR.get(name, name[:-4].lower()), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{m}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
