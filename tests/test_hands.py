from decimal import Decimal

import pytest

from railbird.operators import hands as H
from railbird.operators.site import fees_paid
from railbird.sources.archive import split_records
from tests.worked_hands import FLAG_SEATS, NETS, all_hands, hand_text


def _archive(spark, files):
    return spark.createDataFrame(list(files.items()), "path string, content string")


@pytest.fixture(scope="module")
def parsed(spark):
    content = "\n\n".join(all_hands()) + "\n\n"
    recs = split_records(_archive(spark, {"a/2015-01-05 HH NLHE 6max 12 #1.txt": content}))
    return H.parse_records(recs.where("kind = 'ring'")).cache()


@pytest.fixture(scope="module")
def facts(parsed):
    return H.player_hands(H.accepted_hands(parsed)).cache()


def test_all_worked_hands_accepted(parsed):
    rows = parsed.select("hand_id", "reason").collect()
    assert sorted(r.hand_id for r in rows) == [1001, 1002, 1003, 1004, 1005, 1006]
    assert all(r.reason is None for r in rows)


def test_nets(facts):
    got = {(r.hand_id - 1000, r.seat): r.net for r in facts.collect()}
    for hand, seats in NETS.items():
        for seat, net in seats.items():
            assert got[(hand, seat)] == Decimal(str(net)).quantize(Decimal("0.01")), (hand, seat)


def test_nets_sum_to_minus_rake(parsed, facts):
    rake = {r.hand_id: r.rake for r in parsed.collect()}
    total = {}
    for r in facts.collect():
        total[r.hand_id] = total.get(r.hand_id, 0) + r.net
    for hand_id, s in total.items():
        assert s == -rake[hand_id]


@pytest.mark.parametrize("flag", sorted(FLAG_SEATS))
def test_flags(facts, flag):
    rows = facts.select("hand_id", "seat", flag).collect()
    for hand in range(1, 7):
        seats = {r.seat for r in rows if r.hand_id == 1000 + hand and r[flag] == 1}
        assert seats == FLAG_SEATS[flag][hand], (flag, hand)


def test_action_lines(parsed):
    hands = H.accepted_hands(parsed)
    row = H.action_lines(hands).where("hand_id = 1001").first()
    assert row.preflop == "4R6.001F0.002F0.003C4.00"
    assert row.flop == "3X0.004B8.003F0.00"
    assert row.turn == ""
    assert row.blinds == "2SB1.003BB2.00"
    assert row.winners == "4W12.50"
    assert row.refunds == "4U8.00"


def test_street_wagers(parsed):
    rows = H.street_wagers(H.accepted_hands(parsed)).where("hand_id = 1002").collect()
    got = {(r.seat, r.street): r.wager for r in rows}
    assert got[(4, "preflop")] == Decimal("20.00")
    assert got[(2, "preflop")] == Decimal("20.00")
    assert got[(1, "preflop")] == Decimal("6.00")
    assert got[(2, "flop")] == Decimal("25.00")
    assert (3, "preflop") not in got


def test_cards_and_payouts(parsed):
    hands = H.accepted_hands(parsed)
    cards = {(r.hand_id, r.kind, r.seat): r.cards for r in H.hand_cards(hands).collect()}
    assert cards[(1001, "dealt", 1)] == ["9c", "4d"]
    assert cards[(1002, "board", None)] == ["Ks", "8h", "3d", "4c", "9s"]
    assert cards[(1002, "shown", 4)] == ["Qh", "Qd"]
    assert (1001, "shown", 4) not in cards
    pays = H.hand_payouts(hands).where("hand_id = 1003").orderBy("payout_no").collect()
    assert [(p.seat, p.kind, p.pot, p.amount) for p in pays] == [
        (3, "split", "Pot", Decimal("4.50")), (4, "split", "Pot", Decimal("4.50"))]


def _reason(spark, text):
    recs = split_records(_archive(spark, {"x/r.txt": text}))
    rows = H.parse_records(recs).collect()
    return [r.reason for r in rows]


def test_rejections(spark):
    g1 = hand_text(1)
    assert _reason(spark, g1.replace("Table: NLHE 6max 1/2 #1", "Table: Friday Game")) == ["unknown_table"]
    assert _reason(spark, g1.replace("bob posts small blind 1\n", "")) == ["no_small_blind"]
    assert _reason(spark, g1.replace("ann has the dealer button\n", "")) == ["no_dealer"]
    assert _reason(spark, g1.replace("cy checks", "zed checks")) == ["unseated_actor"]
    g2 = hand_text(2)
    assert _reason(spark, g2.replace("** Turn ** [4c]\n", "")) == ["river_without_turn"]
    # no rake line: not a hand record at all
    assert _reason(spark, g1.replace("Rake (0.50)", "")) == []


def test_variations(spark):
    g2 = hand_text(2)
    # both players check the flop
    checked = g2.replace("bob bets 25\ndee calls 25", "bob checks\ndee checks")
    # dee mucks
    mucked = g2.replace("\ndee shows [Qh Qd]", "")
    # side pots
    side = g2.replace("bob wins Pot (96)", "bob wins Main Pot (60)\nbob wins Side Pot 1 (36)")
    # two refunds
    g1 = hand_text(1).replace("dee refunded 8", "dee refunded 5\ndee refunded 3")
    files = {f"v/{i}.txt": t.replace("Hand #1002", f"Hand #20{i}").replace("Hand #1001", f"Hand #20{i}")
             for i, t in enumerate([checked, mucked, side, g1])}
    recs = split_records(_archive(spark, files))
    facts = {(r.hand_id, r.seat): r for r in H.player_hands(H.accepted_hands(H.parse_records(recs))).collect()}
    assert facts[(200, 2)].op_cbet == 1 and facts[(200, 2)].cbet == 0
    assert facts[(201, 4)].wtsd == 0
    assert facts[(202, 2)].net == Decimal("51.00")
    assert facts[(203, 4)].net == Decimal("6.50")


def test_duplicate_hand_counted_once(spark):
    g1 = hand_text(1)
    recs = split_records(_archive(spark, {"b.txt": g1 + "\n\n" + g1, "a.txt": g1}))
    hands = H.accepted_hands(H.parse_records(recs)).collect()
    assert len(hands) == 1 and hands[0].path == "a.txt"


def test_shown_ranges(parsed):
    rows = H.shown_ranges(H.accepted_hands(parsed)).collect()
    assert {tuple(r) for r in rows} == {
        ("bob", "raise", "AKo", 1, 1, 1.0), ("dee", "raise", "QQ", 1, 0, 1.0),
        ("cy", "none", "32o", 1, 1, 1.0), ("dee", "call", "55", 1, 1, 1.0)}


def test_replay_of_a_raised_pot(parsed):
    rows = H.hand_replay(H.accepted_hands(parsed)).where("hand_id in (1002, 1004)").orderBy("hand_id", "step").collect()
    shown = [(r.street, r.player, r.verb, float(r.paid), float(r.pot), float(r.stack), float(r.to_call)) for r in rows]
    assert [r.step for r in rows] == [*range(1, 15), *range(1, 10)]
    assert shown[:13] == [
        ("blinds", "bob", "P", 1, 0, 200, 0), ("blinds", "cy", "P", 2, 1, 200, 0),
        ("preflop", "dee", "R", 6, 3, 200, 2), ("preflop", "ann", "C", 6, 9, 200, 6), ("preflop", "bob", "R", 19, 15, 199, 5),
        ("preflop", "cy", "F", 0, 34, 198, 18), ("preflop", "dee", "C", 14, 34, 194, 14), ("preflop", "ann", "F", 0, 48, 194, 14),
        ("flop", "bob", "B", 25, 48, 180, 0), ("flop", "dee", "C", 25, 73, 180, 25),
        ("turn", "bob", "X", 0, 98, 155, 0), ("turn", "dee", "X", 0, 98, 155, 0), ("river", "bob", "X", 0, 98, 155, 0)]
    # dee posts 3 at once, of which 2 count towards the street, so a raise to 6 costs 4 more.
    assert [r[1:] for r in shown if r[1] == "dee"][-3:] == [
        ("dee", "P", 3, 3, 200, 0), ("dee", "R", 4, 6, 197, 0), ("dee", "R", 34, 28, 193, 12)]


def test_steps_pay_for_pots_and_rake(parsed):
    hands = H.accepted_hands(parsed)
    paid, out = {}, {r.hand_id: r.rake for r in parsed.collect()}
    for r in H.hand_replay(hands).collect():
        paid[r.hand_id] = paid.get(r.hand_id, 0) + r.paid
    for r in H.hand_payouts(hands).collect():
        out[r.hand_id] += r.amount
    assert paid == out


def test_fees_of_players_and_months(spark, parsed):
    shares = H.rake_shares(H.accepted_hands(parsed))
    entries = spark.sql("""select 'dee' player, timestamp'2015-01-31 23:00:00' ended_at, cast(1.5 as decimal(18,2)) fee
                           union all select 'dee', timestamp'2015-02-01 00:00:00', 2 union all select 'eve', timestamp'2015-02-01 00:00:00', 0""")
    rows = {(r.player, str(r.month)): r for r in fees_paid(shares, entries).collect()}
    ring = [r for (_, month), r in rows.items() if month == "2015-01-01"]
    assert abs(sum(r.rake for r in ring) - 3.5) < 1e-9 and sum(r.hands for r in ring) == 24
    # Rake of 0.5, 2 and 1: dee put in 6 of 13, 45 of 98 and nothing.
    dee = rows["dee", "2015-01-01"]
    assert abs(dee.rake - (0.5 * 6 / 13 + 2 * 45 / 98)) < 1e-9 and abs(dee.total - dee.rake - 1.5) < 1e-9
    assert [(r.hands, r.rake, r.tournaments, float(r.fees)) for r in (rows["dee", "2015-02-01"], rows["eve", "2015-02-01"])] == [
        (0, 0.0, 1, 2.0), (0, 0.0, 1, 0.0)]
