"""Six invented hands that together set every flag, plus variations.

All names, ids and amounts are made up for the tests.
"""

PREAMBLE = """Hand #100{n}-1 - 2015-01-05 10:1{n}:00
Game: NL Hold'em (40 - 200) - Blinds 1/2
Table: NLHE 6max 1/2 #1
Seat 1: ann (200)
Seat 2: bob (200)
Seat 3: cy (200)
Seat 4: dee (200)
ann has the dealer button
bob posts small blind 1
cy posts big blind 2"""

BODIES = {
    # a c-bet takes the pot
    1: """** Hole Cards **; Dealt to ann [9c 4d]; dee raises to 6; ann folds; bob folds; cy calls 4
** Flop ** [Ah 7d 2c]; cy checks; dee bets 8; cy folds
dee refunded 8; dee wins Pot (12.50); Rake (0.50)""",
    # a 3-bet pot reaches showdown
    2: """** Hole Cards **; dee raises to 6; ann calls 6; bob raises to 20; cy folds; dee calls 14; ann folds
** Flop ** [Ks 8h 3d]; bob bets 25; dee calls 25
** Turn ** [4c]; bob checks; dee checks
** River ** [9s]; bob checks; dee checks
** Pot Show Down ** [Ks 8h 3d 4c 9s]; bob shows [Ac Kd]; dee shows [Qh Qd]
bob wins Pot (96); Rake (2)""",
    # an unraised pot is split; the flop bet is not a c-bet
    3: """** Hole Cards **; dee calls 2; ann folds; bob folds; cy checks
** Flop ** [Ts Jh Qd]; cy bets 2; dee calls 2
** Turn ** [Kc]; cy checks; dee checks
** River ** [As]; cy checks; dee checks
** Pot Show Down ** [Ts Jh Qd Kc As]; cy shows [2c 3d]; dee shows [5h 5d]
cy splits Pot (4.50); dee splits Pot (4.50); Rake (0)""",
    # a 4-bet by a player who posted both blinds
    4: """dee posts small & big blind 3
** Hole Cards **; dee raises to 6; ann raises to 18; bob folds; cy folds; dee raises to 40; ann folds
dee refunded 22; dee wins Pot (40); Rake (0)""",
    # the c-bet is raised; the folds that follow are not folds to a c-bet
    5: """** Hole Cards **; dee folds; ann raises to 5; bob calls 4; cy calls 3
** Flop ** [6s 6h Jd]; bob checks; cy checks; ann bets 10; bob raises to 30; cy folds; ann folds
bob refunded 20; bob wins Pot (34); Rake (1)""",
    # everyone folds to the big blind, who never acts
    6: """** Hole Cards **; dee folds; ann folds; bob folds
cy refunded 1; cy wins Pot (2); Rake (0)""",
}


def hand_text(n: int, body: str | None = None, preamble: str | None = None) -> str:
    pre = (preamble or PREAMBLE).format(n=n)
    text = body if body is not None else BODIES[n]
    return pre + "\n" + text.replace("; ", "\n")


def all_hands() -> list[str]:
    return [hand_text(n) for n in range(1, 7)]


# Expected nets per seat (1 ann, 2 bob, 3 cy, 4 dee) and hand.
NETS = {
    1: {1: 0, 2: -1, 3: -6, 4: 6.5},
    2: {1: -6, 2: 51, 3: -2, 4: -45},
    3: {1: 0, 2: -1, 3: 0.5, 4: 0.5},
    4: {1: -18, 2: -1, 3: -2, 4: 21},
    5: {1: -15, 2: 19, 3: -5, 4: 0},
    6: {1: 0, 2: -1, 3: 1, 4: 0},
}

# Seats whose flag is 1, per flag and hand.
FLAG_SEATS = {
    "vpip": {1: {3, 4}, 2: {1, 2, 4}, 3: {4}, 4: {1, 4}, 5: {1, 2, 3}, 6: set()},
    "op_vpip": {1: {1, 2, 3, 4}, 2: {1, 2, 3, 4}, 3: {1, 2, 4}, 4: {1, 2, 3, 4}, 5: {1, 2, 3, 4}, 6: {1, 2, 4}},
    "pfr": {1: {4}, 2: {4}, 3: set(), 4: {4}, 5: {1}, 6: set()},
    "op_pfr": {1: {4}, 2: {4}, 3: {1, 2, 3, 4}, 4: {4}, 5: {1, 4}, 6: {1, 2, 4}},
    "pf3b": {1: set(), 2: {2}, 3: set(), 4: {1}, 5: set(), 6: set()},
    "op_pf3b": {1: {1, 2, 3}, 2: {1, 2}, 3: set(), 4: {1}, 5: {2, 3}, 6: set()},
    "f_pf3b": {1: set(), 2: {3}, 3: set(), 4: {2}, 5: set(), 6: set()},
    "c_pf3b": {1: set(), 2: {4}, 3: set(), 4: set(), 5: set(), 6: set()},
    "r_pf3b": {1: set(), 2: set(), 3: set(), 4: {4}, 5: set(), 6: set()},
    "cbet": {1: {4}, 2: {2}, 3: set(), 4: set(), 5: {1}, 6: set()},
    "op_cbet": {1: {4}, 2: {2}, 3: set(), 4: set(), 5: {1}, 6: set()},
    "f_cbet": {1: {3}, 2: set(), 3: set(), 4: set(), 5: set(), 6: set()},
    "c_cbet": {1: set(), 2: {4}, 3: set(), 4: set(), 5: set(), 6: set()},
    "r_cbet": {1: set(), 2: set(), 3: set(), 4: set(), 5: {2}, 6: set()},
    "wtsd": {1: set(), 2: {2, 4}, 3: {3, 4}, 4: set(), 5: set(), 6: set()},
    "wd": {1: {4}, 2: {2}, 3: {3, 4}, 4: {4}, 5: {2}, 6: {3}},
    "wsd": {1: set(), 2: {2}, 3: {3, 4}, 4: set(), 5: set(), 6: set()},
}
