"""Serial, row-by-row versions of the series operators, written from their definitions.

They walk one series in position order with plain Python loops and serve as the
brute-force side of the tests. ``None`` is a missing value.
"""

from __future__ import annotations

import math


def _ratio(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b - 1.0


def _bps(a, b):
    q = _ratio(a, b)
    return None if q is None else q * 10000.0


def _window(xs, t, n):
    if t < n - 1:
        return None
    vals = xs[t - n + 1 : t + 1]
    if any(v is None for v in vals):
        return None
    return vals


def _mean(v):
    return sum(v) / len(v)


def _std(v):
    m = _mean(v)
    return math.sqrt(sum((x - m) ** 2 for x in v) / (len(v) - 1))


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def rolling(xs, n, fn):
    out = []
    for t in range(len(xs)):
        v = _window(xs, t, n)
        out.append(None if v is None else fn(v))
    return out


def ewm_adjusted(xs, span):
    d = 1.0 - 2.0 / (span + 1.0)
    num = den = 0.0
    out = []
    seen = False
    for x in xs:
        num *= d
        den *= d
        if x is not None:
            num += x
            den += 1.0
            seen = True
        out.append(num / den if seen else None)
    return out


def ewm_recursive(xs, alpha, min_periods):
    d = 1.0 - alpha
    y = None
    gap = 0
    count = 0
    out = []
    for x in xs:
        gap += 1
        if x is not None:
            count += 1
            if y is None:
                y = x
            else:
                dg = d**gap
                y = (dg * y + alpha * x) / (dg + alpha)
            gap = 0
        out.append(y if count >= min_periods else None)
    return out


def features(o, h, lo, c, v):
    """All catalogue features and intermediates of one series, as a dict of lists."""
    n = len(c)
    f = {}
    pc = [None] + c[:-1]
    r = [None] + [_ratio(c[t], c[t - 1]) for t in range(1, n)]
    vchg = [None] + [_ratio(v[t], v[t - 1]) for t in range(1, n)]
    f["prev_close"] = pc
    f["close_pct"] = r
    f["close_diff"] = [None] + [c[t] - c[t - 1] for t in range(1, n)]
    f["volume_chg"] = vchg
    for k in (1, 15, 60):
        f[f"{k}m_price_chg"] = [None if t < k else _bps(c[t], c[t - k]) for t in range(n)]
    for k in (15, 60):
        hmax = rolling(h, k, max)
        lmin = rolling(lo, k, min)
        f[f"{k}m_draw_down"] = [_bps(c[t], hmax[t]) for t in range(n)]
        f[f"{k}m_draw_up"] = [_bps(c[t], lmin[t]) for t in range(n)]
        cm, cs = rolling(c, k, _mean), rolling(c, k, _std)
        vm, vs = rolling(v, k, _mean), rolling(v, k, _std)
        f[f"{k}m_z_price"] = [None if cm[t] is None else _div(c[t] - cm[t], cs[t]) for t in range(n)]
        f[f"{k}m_z_volume"] = [None if vm[t] is None else _div(v[t] - vm[t], vs[t]) for t in range(n)]
        f[f"{k}m_chg_std"] = rolling(r, k, _std)
        f[f"mean_{k}"] = cm
        f[f"std_{k}"] = cs
        f[f"sum_{k}"] = rolling(c, k, sum)
        f[f"min_{k}"] = rolling(c, k, min)
        f[f"max_{k}"] = rolling(c, k, max)
    f["5m_smoothed_volume_chg"] = rolling(vchg, 5, _mean)
    f["close_to_high"] = [_bps(c[t], h[t]) for t in range(n)]
    f["close_to_low"] = [_bps(c[t], lo[t]) for t in range(n)]
    f["close_to_open"] = [_bps(c[t], o[t]) for t in range(n)]
    f["log_volume"] = [math.log(x) if x > 0 else None for x in v]
    hmax15, lmin15 = rolling(h, 15, max), rolling(lo, 15, min)
    fso = []
    for t in range(n):
        if hmax15[t] is None:
            fso.append(None)
        else:
            q = _div(100.0 * (c[t] - lmin15[t]), hmax15[t] - lmin15[t])
            fso.append(None if q is None else q - 50.0)
    f["fso"] = fso
    f["sso"] = rolling(fso, 3, _mean)
    gain = rolling([None if x is None else max(x, 0.0) for x in r], 15, _mean)
    loss = rolling([None if x is None else max(-x, 0.0) for x in r], 15, _mean)
    rsi = []
    for t in range(n):
        if gain[t] is None:
            rsi.append(None)
        else:
            q = _div(gain[t], gain[t] + loss[t])
            rsi.append(None if q is None else 100.0 * q - 50.0)
    f["rsi"] = rsi
    obv, total = [], 0.0
    for t in range(n):
        if r[t] is None:
            obv.append(None)
        else:
            total += v[t] * (1.0 if r[t] > 0 else -1.0 if r[t] < 0 else 0.0)
            obv.append(total)
    f["obv"] = obv
    e12, e26 = ewm_adjusted(c, 12), ewm_adjusted(c, 26)
    line = [a - b for a, b in zip(e12, e26)]
    sig = ewm_adjusted(line, 9)
    f["ewm_12"], f["ewm_26"] = e12, e26
    f["macd_line"], f["signal"] = line, sig
    f["divergence"] = f["macd"] = [a - b for a, b in zip(line, sig)]
    # Directional movement and the non-standard 15-row smoothing.
    pdm = [None] + [max(h[t] - h[t - 1], 0.0) for t in range(1, n)]
    mdm = [None] + [max(lo[t - 1] - lo[t], 0.0) for t in range(1, n)]
    tr = [h[0] - lo[0]] + [max(h[t] - lo[t], h[t] - c[t - 1], lo[t] - c[t - 1]) for t in range(1, n)]
    f["plus_dm"], f["minus_dm"], f["true_range"] = pdm, mdm, tr

    def smooth(x):
        s = rolling(x, 15, sum)
        out = []
        for t in range(n):
            if s[t] is None:
                out.append(None)
            elif t == 0 or s[t - 1] is None or x[t] is None:
                out.append(s[t])
            else:
                out.append(s[t] - (s[t - 1] / 15.0 - x[t]))
        return out

    str_, spdm, smdm = smooth(tr), smooth(pdm), smooth(mdm)
    pdi = [None if a is None else _div(100.0 * a, b) for a, b in zip(spdm, str_)]
    mdi = [None if a is None else _div(100.0 * a, b) for a, b in zip(smdm, str_)]
    dx = []
    for a, b in zip(pdi, mdi):
        dx.append(None if a is None or b is None else _div(100.0 * abs(a - b), abs(a + b)))
    f["plus_di"], f["minus_di"], f["dx"] = pdi, mdi, dx
    seed_vals = [x for x in dx[15:30] if x is not None]
    seeded = list(dx)
    if seed_vals:
        m = sum(seed_vals) / len(seed_vals)
        for t in range(15, min(30, n)):
            seeded[t] = m
    f["adx"] = ewm_recursive(seeded, 1.0 / 15.0, 15)
    f["ewm_dx"] = ewm_recursive(dx, 1.0 / 15.0, 15)
    return f
