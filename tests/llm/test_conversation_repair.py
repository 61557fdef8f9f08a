import itertools
import random
import re

from ratewise.llm import conversation_repair as R

PROPER = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int, repaired string"


def brute_force(initials, faults, longest):
    """Least (cost, audit) over all ways to reach every proper order of up to ``longest`` turns."""
    n, found = len(initials), []
    for size in range(longest + 1):
        for goal in map("".join, itertools.product("sua", repeat=size)):
            if not PROPER.fullmatch(goal):
                continue
            # From the end, as a letter put in front of two audits keeps their order.
            best = {(n, size): (0, "")}
            for i, j in itertools.product(range(n, -1, -1), range(size, -1, -1)):
                ways = []
                if i < n:
                    ways.append((i + 1, j, 3, "D"))
                if j < size and goal[j] != "s":
                    ways.append((i, j + 1, 2, "I"))
                if i < n and j < size and faults[i] not in ("blank", "duplicate"):
                    stays = int(faults[i] == "truncated")
                    if initials[i] == goal[j]:
                        ways.append((i + 1, j + 1, stays, "K"))
                    if goal[j] != "s":
                        ways.append((i + 1, j + 1, stays + 2, "R"))
                reached = [(best[a, b][0] + more, letter + best[a, b][1]) for a, b, more, letter in ways if (a, b) in best]
                if reached:
                    best[i, j] = min(reached)
            if (0, 0) in best:
                found.append(best[0, 0])
    return min(found)


def test_cheapest_edits_match_all_alignments():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.randint(0, 6)
        initials = [rng.choice("suax") for _ in range(n)]
        faults = [rng.choice(["blank", "duplicate", "truncated", None, None, None]) for _ in range(n)]
        cost, edits = R.cheapest_edits(initials, faults)
        want = brute_force(initials, faults, n + 3)
        assert (cost, "".join(letter for letter, _ in edits)) == want


def test_long_conversation():
    initials = ["u", "u", "a"] * 20_000
    cost, edits = R.cheapest_edits(initials, [None] * len(initials))
    assert cost == 40_000 and len(edits) == 80_000


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


def test_repairs_and_odd_rows(spark):
    # Made-up turns with nulls, blank texts, repeated rows, gaps and texts cut short.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "Is it?"), (2, 0, "user", "Is it?"), (2, 4, "assistant", "It is"), (2, 5, "user", None),
            (3, None, None, None), (None, 1, "tool", "Done."), (4, 7, "assistant", "a" * 100_000 + ".")]
    got = {r["conv_id"]: r.asDict(recursive=True) for r in R.repair_conversations(table(spark, rows)).collect()}
    kinds = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [got[1][k] for k in kinds] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [got[2][k] for k in kinds] == [3, 1, 1, 1, 1, 7, "KDKD"]
    assert got[2]["repaired"] == [{"role": "user", "text": "Is it?"}, {"role": "assistant", "text": "It is"}]
    assert [got[3][k] for k in kinds] == [0, 1, 0, 0, 0, 3, "D"] and got[3]["repaired"] == []
    assert [got[None][k] for k in kinds] == [0, 0, 0, 0, 0, 3, "D"]
    assert (got[4]["cost"], got[4]["audit"], got[4]["repaired"][0]) == (2, "IK", {"role": "user", "text": ""})
    assert R.conversation_repair_report(table(spark, [])).count() == 0
