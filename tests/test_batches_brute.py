"""Per-batch view messages checked against a batch-by-batch replay in plain Python."""

from collections import defaultdict

import pytest

from rowtide.plans import changelogs
from tests import reference_decoder as ref

BATCH_US = 6 * 3600 * 1_000_000
COLS = {t: [n for n, _ in ref.DECLARED[t]] for t in ref.DECLARED}


def _batch(rec) -> int:
    ts = rec["timestamp"]
    return int(ts.timestamp() * 1_000_000) // BATCH_US


def _replay(data_dir, tables):
    """Yield (batch, env, contents per table) after each batch that touches env."""
    events = defaultdict(list)
    for t in tables:
        for env, _pos, p, rec in ref.valid_events(data_dir, t):
            events[(_batch(rec), env)].append((t, p))
    weights = defaultdict(int)
    for b, env in sorted(events):
        for t, p in events[(b, env)]:
            if p["op"] in ("u", "d"):
                weights[(t, env, tuple(p["before"].get(c) for c in COLS[t]))] -= 1
            if p["op"] in ("r", "c", "u"):
                weights[(t, env, tuple(p["after"].get(c) for c in COLS[t]))] += 1
        contents = {t: {row: n for (tt, e, row), n in weights.items() if tt == t and e == env and n > 0}
                    for t in tables}
        yield b, env, contents


def _emit(per_env_results):
    out = set()
    for env, seq in per_env_results.items():
        prev, had = None, False
        for b, res in seq:
            if not had or res != prev:
                start = b * BATCH_US
                if had and prev is not None:
                    out.add((env, start, "d", prev))
                if res is not None:
                    out.add((env, start, "c", res))
            prev, had = res, True
    return out


def _ts(r):
    return int(r["batch_start"].timestamp() * 1_000_000)


@pytest.mark.parametrize("which", ["odd"])
def test_stock_total_per_batch(spark, request, which):
    d = request.getfixturevalue(which)
    seq = defaultdict(list)
    for b, env, contents in _replay(d, ["products_on_hand"]):
        vals = [(q, n) for (q, _pid), n in contents["products_on_hand"].items() if q is not None]
        seq[env].append((b, (sum(q * n for q, n in vals),) if vals else (None,)))
    expected = {(e, s, op, v[0]) for e, s, op, v in _emit(seq)}
    got = {(r["env_id"], _ts(r), r["op"], r["summed"])
           for r in changelogs.stock_totals_per_batch(spark, d).collect()}
    assert got == expected
