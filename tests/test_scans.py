import random

from pyspark.sql import functions as F

from rowsift.operators import scans


def _brute_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if start is None or t - last >= gap:
            if start is not None:
                out.append((start, last + gap, n))
            start, n = t, 0
        last, n = t, n + 1
    if start is not None:
        out.append((start, last + gap, n))
    return out


def _brute_gaps(times, min_gap):
    ts = sorted(set(times))
    return [(a, b, b - a) for a, b in zip(ts, ts[1:]) if b - a > min_gap]


def _made_up_times():
    # made up for the test: one hot station with most rows, gaps exactly at the
    # limits, bucket-boundary times and repeated times
    random.seed(11)
    rows = []
    t = 0
    for _ in range(5000):
        t += random.choice([1, 5, 5, 299, 300, 301, 600, 601, 900])
        rows.append((1, t))
        if random.random() < 0.1:
            rows.append((1, t))
    rows += [(2, 0), (2, 300), (2, 599), (2, 1200), (3, 42)]
    return rows


def test_sessions_and_gaps_match_brute_force(spark):
    rows = _made_up_times()
    df = spark.createDataFrame(rows, "station_id int, epoch_s int")
    for station in (1, 2, 3):
        times = [t for s, t in rows if s == station]
        got = sorted((r.session_start, r.session_end, r.n_readings) for r in
                     scans.sessions(df, ["station_id"], "epoch_s", 300).filter(F.col("station_id") == station).collect())
        assert got == _brute_sessions(times, 300)
        got = sorted((r.gap_start, r.gap_end, r.gap_seconds) for r in
                     scans.gaps(df, ["station_id"], "epoch_s", 600).filter(F.col("station_id") == station).collect())
        assert got == _brute_gaps(times, 600)


def test_prior_max_across_chunks(spark):
    random.seed(5)
    vals = [random.randint(0, 1000) for _ in range(3000)]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(vals)], "f string, pos bigint, v int")
    got = {r.pos: r.m for r in scans.prior_max(df, ["f"], "pos", "v", "m", chunk_rows=64).collect()}
    best = None
    for i, v in enumerate(vals):
        assert got[i + 1] == best
        best = v if best is None else max(best, v)


def _brute_ema(rows, alpha):
    out, prev, ema = {}, None, None
    for g, t, v in sorted(rows):
        if g != prev:
            ema, prev = v, g
        else:
            ema = alpha * v + (1 - alpha) * ema
        out[(g, t)] = ema
    return out


def test_exponential_average_hot_group_and_nan(spark):
    # made up for the test: one group holds almost all rows and spans every
    # task; group 2 has a NaN in the middle; group 3 has a single row
    random.seed(2)
    rows = [(1, t, random.uniform(3.0, 4.0)) for t in range(20000)]
    rows += [(2, t, float("nan") if t == 5 else float(t)) for t in range(10)] + [(3, 0, 7.0)]
    df = spark.createDataFrame(rows, "g int, t int, v double").repartition(3)
    got = {(r.g, r.t): r.ema for r in scans.exponential_average(df, "g", ["t"], "v", 0.1).collect()}
    want = _brute_ema(rows, 0.1)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g != g and w != w) or abs(g - w) <= 1e-9 * max(1.0, abs(w)), (k, g, w)


def test_exponential_average_of_infinite_values(spark):
    # made up for the test: infinities of both signs, one followed by over 10,000 rows
    inf = float("inf")
    rows = [(1, t, {1: inf}.get(t, 3.0)) for t in range(12000)]
    rows += [(2, t, v) for t, v in enumerate([3.0, -inf, 3.0, inf, 3.0])] + [(3, 0, inf), (3, 1, 1.0)]
    df = spark.createDataFrame(rows, "g int, t int, v double").repartition(3)
    got = {(r.g, r.t): r.ema for r in scans.exponential_average(df, "g", ["t"], "v", 0.1).collect()}
    want = _brute_ema(rows, 0.1)
    assert {k: str(v) for k, v in got.items()} == {k: str(v) for k, v in want.items()}
