"""Numbering a partition's rows: the order, and how many of them are in memory."""

import weakref
from types import SimpleNamespace

import pandas as pd

from postsieve.streaming.keyed import _append


class State(SimpleNamespace):
    exists = True

    def update(self, value):
        self.get = value


def test_rows_are_numbered_in_order_without_holding_them_all():
    seen = []

    def batches():
        for n in range(20):
            batch = pd.DataFrame({"msg_id": range(n, 2_000, 20), "at": [i // 7 for i in range(2_000 - n, 0, -20)], "value": b"x"})
            seen.append(weakref.ref(batch))
            assert sum(ref() is not None for ref in seen) <= 2
            yield batch

    state = State(get=(5,))
    rows = pd.concat(list(_append((0,), batches(), state)))
    assert list(rows.columns) == ["msg_id", "value", "offset"] and state.get == (2_005,)
    at = {i: (2_000 - i) // 7 for i in range(2_000)}
    assert list(rows.sort_values("offset").msg_id) == sorted(at, key=lambda i: (at[i], i))
    assert sorted(rows.offset) == list(range(5, 2_005))
