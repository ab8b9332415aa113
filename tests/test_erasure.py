"""Erasing shoppers, also when a run stops between two tables. All rows are made up."""

import pytest

from eventloom.plans.erasure import erase_users
from eventloom.plans.warehouse import Warehouse
from eventloom.schemas import EVENT_SCHEMA


def test_a_stopped_erasure_ends_like_a_whole_one(spark, tmp_path, monkeypatch):
    stored = Warehouse(spark, f"{tmp_path}/tables", {"one": EVENT_SCHEMA, "two": EVENT_SCHEMA})
    fields = EVENT_SCHEMA.fieldNames()
    rows = lambda pairs: spark.createDataFrame([tuple({"user_id": u, "user_session": s}.get(f) for f in fields) for u, s in pairs], EVENT_SCHEMA)
    stored.replace("one", rows([(1, "a"), (1, None), (2, "a"), (2, "b"), (None, None), (None, "a")]))
    # Only table one tells that session a was shopper 1's.
    stored.replace("two", rows([(None, "a"), (None, "a"), (None, "b"), (3, "a"), (3, "c")]))

    replace = stored.replace
    with monkeypatch.context() as patch:
        patch.setattr(stored, "replace", lambda name, df: replace(name, df) if name == "one" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_users(stored, [1], f"{tmp_path}/request")
    assert stored.count("two") == 5
    counts = lambda request: sorted(map(tuple, erase_users(stored, [1], f"{tmp_path}/{request}").collect()))
    assert counts("request") == [("one", 6, 3, 3), ("two", 5, 2, 3)]
    left = sorted(stored.read("two").select("user_id", "user_session").collect(), key=str)
    assert [tuple(r) for r in left] == [(3, "a"), (3, "c"), (None, "b")]
    assert counts("next-request") == [("one", 3, 0, 3), ("two", 3, 0, 3)]
