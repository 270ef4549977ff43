import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stellate.llm.conversation_repair import Repair, repair_conversations, summarise_repairs

SOUND = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Tries every way to edit the made-up rows (initial, fault), with up to two insertions in each place."""
    best = None
    for choice in itertools.product(*[["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in rows]):
        for inserted in itertools.product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            roles, audit, cost = "", "", 0
            for place, added in enumerate(inserted):
                roles, audit, cost = roles + added, audit + "I" * len(added), cost + 3 * len(added)
                if place < len(rows):
                    edit, (initial, fault) = choice[place], rows[place]
                    audit += edit[0]
                    roles += {"D": "", "K": initial}.get(edit, edit[1:])
                    cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (fault == "truncated" and edit != "D")
            if SOUND.fullmatch(roles) and (best is None or (cost, audit, roles) < best):
                best = cost, audit, roles
    return best


def repaired(rows):
    search, out = Repair(), []
    for row in rows:
        out += search.add(row, *row)
    out += search.finish()
    edits = [(edit, initial, row) for row, edits in out for edit, initial in edits]
    cost = sum({"K": 0, "D": 4}.get(e, 3) + 3 * (e in "KR" and row[1] == "truncated") for e, _, row in edits)
    return cost, "".join(e for e, _, _ in edits), "".join(initial for _, initial, _ in edits)


def test_repair_is_the_cheapest_of_all():
    kinds = [*itertools.product("sua ", [None, "truncated"]), ("u", "blank"), ("a", "duplicate")]
    pick = random.Random(5)
    cases = [list(rows) for n in range(3) for rows in itertools.product(kinds, repeat=n)]
    cases += [[pick.choice(kinds) for _ in range(3)] for _ in range(60)] + [[pick.choice(kinds) for _ in range(4)] for _ in range(8)]
    for rows in cases:
        assert repaired(rows) == cheapest(rows), rows


def test_settled_edits_leave_memory():
    search, held, most = Repair(), 0, 0
    pick = random.Random(1)
    for n in range(20_000):
        role = "ua"[n % 2] if pick.random() > 0.1 else pick.choice("sua")
        held += 1 - sum(row is not None for row, _ in search.add((role,), role, pick.choice([None] * 9 + ["blank"])))
        most = max(most, held)
    assert most < 100
    assert sum(row is not None for row, _ in search.finish()) == held


def test_long_undecided_stretch_is_compared_whole():
    """Of rows that are all the user's, every second one changes its role; which ones stays open to the end."""
    for n in (2000, 2001):
        search = Repair()
        out = [x for _ in range(n) for x in search.add((), "u", None)]
        edits = "".join(e for _, edits in [*out, *search.finish()] for e, _ in edits)
        assert edits == ("KR" * (n // 2) if n % 2 == 0 else "KIKR" + edits[4:]) and edits.count("I") == n % 2


def test_odd_rows(spark):
    """Made-up chat turns: without role or text, repeated, blank, cut off, out of order, and without a turn."""
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Well?"), (1, None, "system", "Help."),
            (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 5, "assistant", "no end mark  "), (2, 3, "user", "Hi!"),
            (3, 0, None, None), (4, 0, "tool", "x" * 3_000_000 + "."), (4, 1, "assistant", "Done."), (None, 0, "user", "Who?")]
    table = spark.createDataFrame(rows, COLUMNS).withColumn("fault", F.lit("clash"))
    found = repair_conversations(table)
    edits = {}
    for r in found.orderBy("conv_id").collect():
        edits.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.cost))
    assert edits[1] == [("K", None, "system", 0), ("K", None, "user", 0), ("K", None, "assistant", 0)]
    assert edits[2] == [("K", None, "user", 0), ("D", "duplicate", None, 4), ("D", "duplicate", None, 4),
                        ("K", "truncated", "assistant", 3)]
    assert edits[3] == [("D", "blank", None, 4)]
    assert edits[4] == [("R", None, "user", 3), ("K", None, "assistant", 0)]
    assert edits[None] == [("K", None, "user", 0), ("I", None, "assistant", 3)]
    summary = {r.conv_id: r for r in summarise_repairs(found).collect()}
    assert tuple(summary[2])[1:8] == (3, 0, 2, 1, 2, 11, "KDDK")
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_every_row_is_kept_changed_or_deleted(spark, data_root, partitions):
    table = spark.read.parquet(f"{data_root}/odd/conversations.parquet").repartition(partitions)
    rows = repair_conversations(table).where("edit <> 'I'")
    columns = ["conv_id", "turn", F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))]
    assert rows.select("conv_id", "turn", "old_role", "text").exceptAll(table.select(*columns)).count() == 0
    assert rows.count() == table.count()
