import hashlib
import random
import re

import pytest

from carestar.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def expected(rows):
    """Summary of one conversation, with the best edits from every row and state spelled out as texts."""
    rows = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        again = (role, text) in [r[1:] for r in rows[:i]]
        faults.append("blank" if not said else "duplicate" if again else "truncated" if said[-1] not in ".!?" else None)
    wanted = {"": "u", "s": "u", "u": "a", "a": "u"}
    # The best (cost, edits, repaired turns) from each row on, by the initial before it.
    best = {q: (c, "I" * (c // 3), t) for q, c, t in [("", 0, []), ("a", 0, []), ("u", 3, ["assistant:"]), ("s", 6, ["user:", "assistant:"])]}
    for (_, role, text), fault in reversed(list(zip(rows, faults))):
        here = {}
        for q in wanted:
            options = [(4 + best[q][0], "D" + best[q][1], best[q][2])]
            if fault not in ("blank", "duplicate"):
                extra, name = 3 * (fault == "truncated"), {"u": "user", "a": "assistant"}[wanted[q]]
                options.append((3 + extra + best[wanted[q]][0], "R" + best[wanted[q]][1], [f"{name}:{text}", *best[wanted[q]][2]]))
                if role[0] == wanted[q] or role[0] == "s" and not q:
                    options.append((extra + best[role[0]][0], "K" + best[role[0]][1], [f"{role}:{text}", *best[role[0]][2]]))
            here[q] = min(options)
        for _ in range(4):
            here = {q: min(here[q], (3 + here[w][0], "I" + here[w][1], [{"u": "user:", "a": "assistant:"}[w], *here[w][2]])) for q, w in wanted.items()}
        best = here
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, repaired = best[""]
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


@pytest.fixture
def many_tasks(spark):
    """Keeps small tables in as many tasks as large ones."""
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equals_the_best_of_all_edits(spark, many_tasks):
    # Made-up turns with every fault, and one conversation that is spread over all tasks.
    pick = random.Random(5)
    texts = ["A b.", "Why?", "Cut off", "so \n", " \t", "", None, "Ü!", "no.\xa0", *[f"{k}." for k in range(9)]]
    rows = []
    for conv_id, size in [(None, 3), (-1, 400), *((k, pick.randint(1, 12)) for k in range(300))]:
        roles = ["user", "assistant"] if pick.random() < 0.5 else ["user", "assistant", "system", "tool", None]
        for turn in range(size):
            row = (conv_id, pick.choice([turn, turn, turn, turn + 1, None]), pick.choice(roles), pick.choice(texts) if size < 20 or pick.random() < 0.1 else f"{turn}.", "x")
            rows += [row] * pick.choice([1, 1, 1, 1, 2])
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in conversations.summaries(repaired).collect()}
    assert found == {c: expected([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert repaired.where("conv_id = -1").selectExpr("place >> 40").distinct().count() > 1


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "assistant", "Hello.", ""), (1, 2, "user", " ", ""), (1, 3, "user", "Bye", "")]
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [tuple(r)[2:] for r in found] == [
        (0, None, "K", "system", "system", "Be kind."), (None, None, "I", None, "user", ""), (1, None, "K", "assistant", "assistant", "Hello."),
        (2, "blank", "D", "user", None, None), (3, "truncated", "D", "user", None, None)]


def test_no_turns(spark):
    repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == 0 and conversations.summaries(repaired).count() == 0
