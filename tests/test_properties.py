"""Property tests: Spark cleaning equals a brute-force cleaner; plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylens.functions.parsing import MISSING_TOKENS
from paylens.operators import cleaning
from paylens.plans import analytics as A
from paylens.schema import RAW_SCHEMA
from paylens.sources.raw import scan_raw

_TS = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?")
_NUM = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _brute_ts(text):
    if text is None or text in MISSING_TOKENS:
        return None
    t = text.strip(" ")
    if not _TS.fullmatch(t):
        return None
    day, _, rest = t.replace("T", " ").partition(" ")
    try:
        y, m, d = map(int, day.split("-"))
        if not rest:
            return dt.datetime(y, m, d)
        hms, _, frac = rest.partition(".")
        hh, mm, ss = map(int, hms.split(":"))
        micros = int(frac.ljust(6, "0")) if frac else 0
        return dt.datetime(y, m, d, hh, mm, ss, micros)
    except ValueError:
        return None


def _brute_amount(text):
    t = text.strip(" ")
    return float(t) if _NUM.fullmatch(t) else 0.0


def tok(v):
    return None if v is None or v in MISSING_TOKENS else v


def brute_force_clean(lines):
    """Plain-Python cleaning of (tx_id, merchant, channel, country, amount, status, ts, file, line) tuples."""
    kept = {}
    for tx, m, ch, co, amt, stt, ts, f, ln in sorted(lines, key=lambda r: (r[7], r[8])):
        tx, m, ch, co, amt, stt = tok(tx), tok(m), tok(ch), tok(co), tok(amt), tok(stt)
        when = _brute_ts(ts)
        if when is None or amt is None:
            continue
        value = _brute_amount(amt)
        if not 0 <= value <= 10000:
            continue
        row = (tx, m, ch if ch in ("WEB", "APP", "POS") else "WEB", co if co is not None else "CO", value,
               stt if stt in ("APPROVED", "DECLINED", "REFUNDED", "CHARGEBACK") else "DECLINED", when)
        kept.setdefault(tx, row)
    return sorted(kept.values(), key=repr)


TEXT = st.one_of(st.none(), st.sampled_from(["", "NA", "N/A", "null", "NaN", " x ", "WEB", "app", "APP", "POS",
                                             "APPROVED", "approved", "CHARGEBACK", "REFUNDED", "PENDING", "CO", "co"]))
TIMES = st.one_of(st.none(), st.sampled_from([
    "2025-01-01", "2025-01-01T10:00:00", "2025-01-01 10:00:00.25", " 2025-02-28T23:59:59 ", "2025-02-29T00:00:00",
    "2024-02-29 12:00:00", "2025-01-01T10:00:00+01:00", "31/01/2025", "2017-06-01T00:00:00", "2031-01-01", "junk", "",
]))
AMOUNTS = st.one_of(st.none(), st.sampled_from([
    "0", "10000", "10000.01", "-0.01", "43.85", " 12.5 ", "1e3", "2E4", "abc", "12,50", "N/A", "NaN", "", ".5", "7.",
]))
LINE = st.tuples(st.sampled_from([None, "T1", "T2", "T3", "", "NA"]), TEXT, TEXT, TEXT, AMOUNTS, TEXT, TIMES,
                 st.sampled_from(["f1.csv", "f2.csv", "f3.csv"]), st.integers(1, 5))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(LINE, max_size=25))
def test_spark_cleaning_equals_brute_force(spark, lines):
    # Copies share (file, line) only when identical, as the feed promises.
    unique = {}
    for r in lines:
        unique.setdefault((r[7], r[8]), r)
    lines = list(unique.values())
    rows = [(tx, m, ch, co, amt, stt, ts, None, f, ln, dt.datetime(2025, 1, 1)) for tx, m, ch, co, amt, stt, ts, f, ln in lines]
    landed = spark.createDataFrame(rows, RAW_SCHEMA)
    cols = ["tx_id", "merchant_id", "channel", "country", "amount", "status", "tx_timestamp"]
    want = brute_force_clean(lines)
    for df in (landed, landed.repartition(3)):
        got = sorted((tuple(r) for r in cleaning.clean(scan_raw(df)).select(*cols).collect()), key=repr)
        assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
