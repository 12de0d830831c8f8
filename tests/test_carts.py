"""Carts kept by a stream: late events, repeated deliveries and stops against one pass over all events."""

import datetime as dt
import json
import random

import pytest

from basketlake.contracts import CLICK_EVENTS
from basketlake.streaming import carts

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def made_up_events(n=160):
    """Events of few shoppers and products, in random order of time, a fifth of them delivered again."""
    rng = random.Random(5)
    sent = [{"event_id": f"e{k}", "user_id": rng.randrange(4), "session_id": f"s{rng.randrange(9)}",
             "event_type": rng.choice(["add_to_cart", "add_to_cart", "remove_from_cart", "purchase", "view"]),
             "product_id": rng.choice([1, 2, 3, 4, 5, None]), "ts": f"2026-03-02T{rng.randrange(8):02}:{rng.randrange(4):02}:00.000Z"}
            for k in range(n)]
    return sent + rng.sample(sent, n // 5)


def expected(events):
    newest = {}
    for e in events:
        if e["event_type"] != "view" and e["product_id"] is not None:
            key = (e["user_id"], e["product_id"])
            newest[key] = max(newest.get(key, ("", "")), (e["ts"], e["event_id"], e["event_type"], e["session_id"]))
    return sorted((*key, e[3], e[0][11:16]) for key, e in newest.items() if e[2] == "add_to_cart")


def test_tables_cover_every_batch_once():
    held = {n: set(range(n - (n & -n) + 1, n + 1)) for n in range(1, 100)}
    for n in range(100):
        parts = [held[table] for table in carts.tables_upto(n)]
        assert sum(map(len, parts)) == n and set().union(*parts) == set(range(1, n + 1))


def test_carts_after_every_batch_and_a_stop(spark, tmp_path, monkeypatch):
    events = made_up_events()
    landing, lake, ckpt = (str(tmp_path / name) for name in ("landing", "lake", "checkpoint"))

    def current():
        return sorted((r.user_id, r.product_id, r.session_id, f"{r.added_at:%H:%M}") for r in carts.read_carts(spark, lake).collect())

    write, landed = carts.replace_batch, 0
    for upto in (30, 60, 61, 110, len(events)):
        rows = [(k, 0, START + dt.timedelta(seconds=k), json.dumps(events[k])) for k in range(landed, upto)]
        spark.createDataFrame(rows, CLICK_EVENTS.schema).coalesce(1).write.mode("append").parquet(landing)
        landed = upto
        if upto == 110:   # the stream stops after writing the carts and before recording the batch
            def stopped(*args):
                write(*args)
                raise RuntimeError("stopped")
            with monkeypatch.context() as patch:
                patch.setattr(carts, "replace_batch", stopped)
                with pytest.raises(Exception):
                    carts.run_carts(spark, landing, lake, ckpt)
        carts.run_carts(spark, landing, lake, ckpt)
        assert current() == expected(events[:upto])
    carts.run_carts(spark, landing, lake, ckpt)
    assert current() == expected(events)
