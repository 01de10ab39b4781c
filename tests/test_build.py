"""Stored jobs: ids given once, builds that go on after a stop, and other dates."""

from __future__ import annotations

import datetime as dt

import pytest

from immogrid.plans import rebuild, sales
from immogrid.store import TableStore


def test_stored_sales_are_numbered(spark, small_dir, tmp_path):
    stored = sales.load_transactions(spark, small_dir, TableStore(spark, str(tmp_path)))
    want = sales.transactions_frame(spark, small_dir)
    assert stored.columns == want.columns
    assert sorted(r[0] for r in stored.select("transaction_id").collect()) == list(range(1, want.count() + 1))
    plain = lambda df: sorted(map(str, df.drop("transaction_id").collect()))
    assert plain(stored) == plain(want)


def test_build_goes_on_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    asked = ["transactions", "located_sales", "cell_bounds", "cell_values"]
    run = lambda **kwargs: rebuild.run_build(spark, small_dir, str(tmp_path), only=asked, **kwargs)
    with monkeypatch.context() as stopped:
        stopped.setattr(rebuild, "store_bounds", lambda store: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    store, ran = run()
    assert ran == asked[2:] and run()[1] == []
    later, ran = run(as_of=dt.date(2026, 7, 1))
    assert ran == asked
    prices = lambda s: {(r.cell, r.property_type): (r.tx_count, round(r.price_m2, 6)) for r in s.read("cell_values").collect()}
    old, new = prices(store), prices(later)
    # every sale is older by as much, so weights shift alike and prices stay
    assert old == new and old
