"""Small made-up bar series for tests, with the irregular rows real feeds contain."""

from __future__ import annotations

import datetime as dt
import math
import random

START = dt.datetime(2021, 3, 1, 23, 0, 0)


def random_walk(n: int, seed: int, flat_from: int | None = None, flat_len: int = 0):
    """OHLCV lists of a positive random walk; an optional flat stretch has equal prices."""
    rng = random.Random(seed)
    price = 100.0
    o, h, lo, c, v = [], [], [], [], []
    for t in range(n):
        flat = flat_from is not None and flat_from <= t < flat_from + flat_len
        op = price
        cl = price if flat else price * math.exp(rng.gauss(0, 0.002))
        hi = max(op, cl) if flat else max(op, cl) * (1 + abs(rng.gauss(0, 0.001)))
        lw = min(op, cl) if flat else min(op, cl) * (1 - abs(rng.gauss(0, 0.001)))
        o.append(op)
        h.append(hi)
        lo.append(lw)
        c.append(cl)
        v.append(round(rng.uniform(0.5, 20.0), 4))
        price = cl
    return o, h, lo, c, v


def bar_rows(symbol: str, n: int, seed: int, gap_every: int = 97, **walk):
    """(symbol, date_time, open, high, low, close, volume) rows; minutes skip now and then."""
    o, h, lo, c, v = random_walk(n, seed, **walk)
    rows = []
    minute = START
    for t in range(n):
        rows.append((symbol, minute, o[t], h[t], lo[t], c[t], v[t]))
        minute += dt.timedelta(minutes=2 if t % gap_every == 5 else 1)
    return rows


BAR_SCHEMA = "symbol string, date_time timestamp_ntz, open double, high double, low double, close double, volume double"
