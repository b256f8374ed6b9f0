"""Jobs on the card processor's log, against their reference SQL and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
from collections import defaultdict

import pytest

from paylens.operators import card_groups, card_log, cases, lifecycle
from paylens.plans import cards as C
from paylens.plans import operations
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (C.processor_reconciliation, C.PROCESSOR_RECONCILIATION_SQL),
    (C.merchant_statements, C.MERCHANT_STATEMENTS_SQL),
    (C.card_testing_attacks, C.CARD_TESTING_ATTACKS_SQL),
    (C.compromised_merchants, C.COMPROMISED_MERCHANTS_SQL),
    (C.customer_retention, C.CUSTOMER_RETENTION_SQL),
    (C.team_backlog_flow, C.TEAM_BACKLOG_FLOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


ATTEMPT = "attempt_id long, tx_id string, card_id long, device_id long, merchant_id string, amount double, outcome string, attempted_at timestamp_ntz"


def at(day: int, hour: int = 12, minute: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute)


def attempts_of(spark, rows):
    """Invented attempts, numbered in turn; the first one is delivered twice."""
    numbered = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered + numbered[:1], ATTEMPT)


def test_each_disagreement_gets_its_first_issue(spark):
    tries = {"gone": ["approved "], "declined": ["APPROVED"], "never": ["DECLINED", None], "twice": ["APPROVED", "APPROVED"], "less": ["APPROVED"],
             "fine": ["DECLINED", "APPROVED"], "refused": ["BLOCKED"], "lost": ["DECLINED"]}
    log = attempts_of(spark, [(tx, 1, 1, "M1", 10.0, outcome, at(1)) for tx, outcomes in tries.items() for outcome in outcomes])
    payments = [("declined", "DECLINED", 10.0), ("never", "REFUNDED", 10.0), ("twice", "APPROVED", 10.0), ("less", "APPROVED", 9.99),
                ("fine", "CHARGEBACK", 10.0), ("refused", "DECLINED", 10.0), ("unseen", "APPROVED", 1.0), (None, "APPROVED", 1.0)]
    found = card_log.processor_reconciliation(log, spark.createDataFrame(payments, "tx_id string, status string, amount double")).collect()
    assert {r["tx_id"]: (r["issue"], r["charges"], r["charged_amount"]) for r in found} == {
        "gone": ("not_in_clean", 1, 10.0), "declined": ("status", 1, 10.0), "never": ("status", 0, 0.0), "twice": ("charged_twice", 2, 20.0), "less": ("amount", 1, 10.0),
    }


def test_a_statement_carries_its_balance_through_quiet_months(spark):
    line = "tx_id string, merchant_id string, status string, amount double, landed_at timestamp_ntz, src_file string, src_line long"
    rows = [("T1", "M1", "APPROVED", 0.1, at(5), "f1", 1), ("T2", "M1", "APPROVED", 0.2, at(5), "f1", 2), ("T1", "other", "REFUNDED", 9.0, at(2, month=3), "f3", 1),
            ("T3", None, "DECLINED", 5.0, at(5), "f1", 3), ("T3", None, "APPROVED", 5.0, at(1, month=4), "f4", 1)]
    found = lifecycle.merchant_statements(spark.createDataFrame(rows, line), at(9, month=4)).orderBy("merchant_id", "month").collect()
    assert [(r[0], r["month"].month, *r[2:]) for r in found] == [
        (None, 4, 0.0, 5.0, 0.0, 5.0), ("M1", 1, 0.0, 0.3, 0.0, 0.3), ("M1", 2, 0.3, 0.0, 0.0, 0.3), ("M1", 3, 0.3, 0.0, 0.1, 0.2), ("M1", 4, 0.2, 0.0, 0.0, 0.2),
    ]


def test_a_run_of_tries_crosses_hours_and_midnight(spark):
    start = at(1, 23, 30)
    run = [(None, None if i == 3 else i, 7, f"M{i % 2}", 1.0, "APPROVED" if i in (5, 6) else "DECLINED", start + dt.timedelta(minutes=10 * i)) for i in range(8)]
    apart = [(None, i, 7, "M1", 1.0, "APPROVED", start + dt.timedelta(minutes=81 + 11 * i)) for i in range(20, 24)]
    other = [(None, i, None, "M1", 1.0, "APPROVED", start) for i in range(30, 40)]
    attacks, blocked = card_log.card_testing_attacks(attempts_of(spark, run + apart + other), min_cards=7)
    assert [tuple(r) for r in attacks.collect()] == [(7, start, start + dt.timedelta(minutes=70), 8, 7, 2, 2, 2.0)]
    assert sorted(r[0] for r in blocked.collect()) == [5, 6]


def test_a_leak_shows_in_later_chargebacks_elsewhere(spark):
    paid = [(None, card, None, merchant, 1.0, "APPROVED", at(31, 23)) for card in range(40) for merchant in (["LEAK"] if card < 10 else ["SAFE"])]
    later = [("bad", card, None, "SHOP" if card < 10 else "SAFE", 1.0, "DECLINED", at(1, 0, month=2)) for card in range(12)]
    charged = spark.createDataFrame([("bad",)], "tx_id string")
    found = card_log.compromised_merchants(attempts_of(spark, paid + later), charged, C.LEAK_MONTH).collect()
    assert [(r["merchant_id"], r["cards"], r["hit_cards"], r["usual_share"]) for r in found] == [("LEAK", 10, 10, 0.25)]
    assert found[0]["p_value"] == pytest.approx(0.25**10)
    assert card_log.compromised_merchants(attempts_of(spark, later), charged, C.LEAK_MONTH).count() == 0


def test_retention_fills_weeks_without_returns(spark):
    # 2025-01-06 is a Monday. Cards 1 and 2 belong to one customer, card 4 to nobody.
    bought = [(1, at(6, 0)), (3, at(12, 23)), (2, at(20)), (3, at(28)), (4, at(6)), (5, at(27, 0))]
    log = attempts_of(spark, [(None, card, None, "M1", 1.0, "approved", when) for card, when in bought])
    cards = spark.createDataFrame([(1, 10), (2, 10), (3, 30), (4, None), (5, 50)], "card_id long, customer_id long")
    found = card_log.customer_retention(log, cards).orderBy("first_week", "weeks_later").collect()
    assert [tuple(r) for r in found] == [(at(6).date(), 0, 2, 2, 1.0), (at(6).date(), 1, 2, 0, 0.0), (at(6).date(), 2, 2, 1, 0.5)]


def groups_by_hand(uses: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest card of each card's group, found by walking from device to device."""
    cards, devices = defaultdict(set), defaultdict(set)
    for card, device in uses:
        cards[device].add(card)
        devices[card].add(device)
    group = {}
    for first in sorted(devices):
        waiting = [] if first in group else [first]
        while waiting:
            card = waiting.pop()
            if card not in group:
                group[card] = first
                waiting.extend(c for d in devices[card] for c in cards[d])
    return group


def test_cards_are_grouped_through_chains_and_hubs(spark):
    chain = [(100 - i + j, i) for i in range(40) for j in (0, 1)]
    uses = chain + [(card, 500) for card in range(200, 260)] + [(259, 501), (300, 501), (400, 600), (401, 600), (402, 601)]
    log = attempts_of(spark, [("bad" if card % 50 == 0 else None, card, device, "M1", 2.0, "APPROVED", at(1)) for card, device in uses])
    groups, members = card_groups.linked_card_groups(log, spark.createDataFrame([("bad",)], "tx_id string"))
    assert sorted(tuple(r) for r in groups.collect()) == [(61, 41, 40, 80, 160.0, 1), (200, 61, 2, 62, 124.0, 1)]
    assert {r["card_id"]: r["group_id"] for r in members.collect()} == {c: g for c, g in groups_by_hand(uses).items() if g < 400}
    pair, _ = card_groups.linked_card_groups(log, spark.createDataFrame([], "tx_id string"), min_cards=1)
    assert {r["group_id"]: r["cards"] for r in pair.collect()} == {61: 41, 200: 61, 400: 2, 402: 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_a_walk_over_all_devices(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = duckdb_rows(data_dir, "SELECT DISTINCT card_id, device_id FROM card_attempts WHERE card_id IS NOT NULL AND device_id IS NOT NULL")
    sizes, devices = defaultdict(int), defaultdict(set)
    group = groups_by_hand(list(rows.itertuples(index=False, name=None)))
    for card in group:
        sizes[group[card]] += 1
    for card, device in rows.itertuples(index=False, name=None):
        devices[group[card]].add(device)
    found = C.linked_card_groups(spark, data_dir).collect()
    assert {(r["group_id"], r["cards"], r["devices"]) for r in found} == {(g, n, len(devices[g])) for g, n in sizes.items() if n >= 3}


def test_block_list_and_members_are_written(spark, sf001):
    C.card_testing_attacks(spark, sf001)
    groups = C.linked_card_groups(spark, sf001)
    root = spark.conf.get("paylens.output.dir")
    newest = lambda pattern: max(glob.glob(f"{root}/{pattern}"))
    members = spark.read.parquet(newest("linked_card_groups/*/members"))
    assert members.count() == groups.agg({"cards": "sum"}).first()[0]
    assert spark.read.parquet(newest("card_testing_attacks/*/block_list")).columns == ["card_id"]


def test_a_handover_counts_for_both_teams(spark):
    rows = [(1, "A", "OPEN", at(1)), (1, "A", "OPEN", at(1)), (1, "B", "open ", at(3, 0)), (1, "B", "CLOSED", at(4, 23)), (2, "A", "OPEN", at(2, 1)), (2, "A", "CLOSED", at(2, 2))]
    flow = cases.team_backlog_flow(spark.createDataFrame(rows, "case_id long, team string, state string, updated_at timestamp_ntz"))
    found = {(r["team"], r["day"].day): (r["open_cases"], r["arrived"], r["departed"]) for r in flow.collect()}
    assert found == {("A", 1): (1, 1, 0), ("A", 2): (1, 0, 0), ("A", 3): (0, 0, 1), ("A", 4): (0, 0, 0),
                     ("B", 1): (0, 0, 0), ("B", 2): (0, 0, 0), ("B", 3): (1, 1, 0), ("B", 4): (0, 0, 1)}


def test_the_last_day_holds_all_open_cases(spark, sf001):
    flow = C.team_backlog_flow(spark, sf001).toPandas()
    assert flow[flow["day"] == flow["day"].max()]["open_cases"].sum() == operations.current_cases(spark, sf001).where("is_open").count()
