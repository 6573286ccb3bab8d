"""Conversation repair against trying every sequence of edits, on made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from ordercraft.llm import conversation_repair as R

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, audit string, row string"
SOUND_ROLES = re.compile("(s?(ua)+)?")


def every_repair(turns, audit="", roles="", cost=0, inserted=0):
    """(cost, audit, roles) of all edits with up to two inserted turns in a row."""
    if inserted < 2:
        for role in "ua":
            yield from every_repair(turns, audit + "I", roles + role, cost + 5, inserted + 1)
    if not turns:
        yield cost, audit, roles
        return
    (initial, fault), rest = turns[0], turns[1:]
    yield from every_repair(rest, audit + "D", roles, cost + 2)
    if fault in (R.SOUND, R.TRUNCATED):
        more = 5 if fault == R.TRUNCATED else 0
        yield from every_repair(rest, audit + "K", roles + initial, cost + more)
        for role in "ua":
            yield from every_repair(rest, audit + "R", roles + role, cost + more + 1)


def test_search_finds_the_best_of_all_repairs():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 3, 4):
        for _ in range(12):
            turns = [(rng.choice("suaa?"), rng.choice([R.SOUND, R.SOUND, R.BLANK, R.REPEATED, R.TRUNCATED])) for _ in range(n)]
            best = min(r[:2] for r in every_repair(turns) if SOUND_ROLES.fullmatch(r[2]))
            assert R.cheapest_repairs(turns) == {R.ASSISTANT: best}, turns


def test_least_costs_never_exceed_the_real_cost():
    for roles in itertools.product("sua", repeat=4):
        turns = [(r, R.TRUNCATED if k == 2 else R.SOUND) for k, r in enumerate(roles)]
        for at, bound in enumerate(R.least_costs(turns)):
            for entry in range(4):
                assert all(bound <= cost for cost, _ in R.cheapest_repairs(turns[at:], entry, whole=False).values())


def best_prefixes(turns):
    """(cost, audit) of the best repair, extending the best prefix of each state turn by turn."""
    best = {R.START: (0, "")}

    def inserted(best):
        best = dict(best)
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                to = R.NEXT[state]
                best[to] = min(best.get(to, (1 << 60, "")), (cost + 5, audit + "I"))
        return best

    for initial, fault in turns:
        ways = []
        for state, (cost, audit) in inserted(best).items():
            ways.append((state, cost + 2, audit + "D"))
            if fault in (R.SOUND, R.TRUNCATED):
                cost += 5 * (fault == R.TRUNCATED)
                ways.append((R.NEXT[state], cost + 1, audit + "R"))
                if (state, initial) in ((0, "s"), (0, "u"), (1, "u"), (3, "u"), (2, "a")):
                    ways.append(({"s": 1, "u": 2, "a": 3}[initial], cost, audit + "K"))
        best = {state: min(w[1:] for w in ways if w[0] == state) for state in {w[0] for w in ways}}
    return min(way for state, way in inserted(best).items() if state in (R.START, R.ASSISTANT))


def plain_report(turns):
    """The report of one conversation's turns (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, given = set(), []
    for _, role, text in turns:
        said = text.strip(R.SPACES)
        fault = R.BLANK if not said else R.REPEATED if (role, text) in seen else R.SOUND if said[-1] in ".!?" else R.TRUNCATED
        seen.add((role, text))
        given.append((role[:1], fault))
    cost, audit = best_prefixes(given)
    numbers = {t for t, _, _ in turns if t is not None}
    faults = [f for _, f in given]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
    repaired = "\n".join(f"{r}:{x}" for r, x in zip(*R.apply_audit(audit, [t[1] for t in turns], [t[2] for t in turns])))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count(R.BLANK), faults.count(R.REPEATED), faults.count(R.TRUNCATED), illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations: short, long, without ids, turn numbers, roles or texts."""
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "assistant", "system", None, "tool"], ["Yes.", "No!", "Well", "Why?", "", None, " \t"]
    found = {k: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice([*texts, f"Text {n} é."])) for n in range(k % 8)] for k in range(40)}
    found[None] = [(0, "user", "Hello."), (1, "assistant", "Hi")]
    found[100] = [(n + n // 50, ("user", "assistant")[n % 2 ^ (n % 37 == 0)], f"Turn {n}" + "." * (n % 11 > 0)) for n in range(300)]
    found[101] = [(7, "user", "Again.")] * 90 + [(8, "assistant", "A long answer. " * 90_000)] * 3
    return found


def test_report_matches_a_plain_version(spark, conversations):
    rows = [(c, *t, "x", "y", "z") for c, turns in conversations.items() for t in turns]
    random.Random(5).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    repaired = R.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in R.repair_report(repaired, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: plain_report(turns) if turns else nothing for c, turns in conversations.items()}


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    repaired = R.repair_conversations(nothing)
    assert repaired.count() == 0 and R.repair_report(repaired, nothing).count() == 0
