"""Conversations mended into ``(system)? (user assistant)+`` by the cheapest edits.

A dynamic program finds for every place in a conversation and every role that
may come next what the rest costs. Edits that lie on a cheapest way form a
graph. Its nodes are ranked by the letters of the edits that follow: first by
one letter, then by two, four and so on, since two ranks half as long, the second
taken where the first ends, give the next one. The ranks decide between equally
cheap ways to begin, and the pointers that were doubled with them lead along the
chosen one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import text_or_empty

SPACE = " \t\n\x0b\x0c\r"
# What edits cost: delete, insert, keep, rerole; and what a truncated text adds if it stays.
EDITS, COSTS, TRUNCATED = "DIKR", (3, 2, 0, 2), 1
# States: nothing may follow; a system turn comes first; a user turn comes first; an assistant turn; a user turn or the end.
NOTHING, SYSTEM, USER, ASSISTANT, MORE = range(5)
WANTED = [None, "s", "u", "a", "u"]
NEXT = np.array([-1, USER, ASSISTANT, MORE, ASSISTANT])
ADDS = np.array([False, False, True, True, True])
FAR = 1 << 40
PLAN = "illegal long, cost long, audit string, plan array<struct<source int, role string>>"


def _cheapest(initials: list[str], faults: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Costs, letters (places in EDITS; -1 at the end) and targets of all nodes, and where each conversation's nodes begin.

    A conversation has a row of nodes, one for each state, before every turn and after the last.
    """
    sizes = np.array([len(part) for part in initials])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    n = begins[-1]
    who = np.frombuffer("".join(part + "." for part in initials).encode("utf-32-le"), np.uint32)
    fault = np.frombuffer("".join(part + "." for part in faults).encode(), np.uint8)
    stays = np.where((fault == ord("b")) | (fault == ord("d")), FAR, np.where(fault == ord("t"), TRUNCATED, 0))
    fits = np.stack([who == ord(letter) if letter else np.zeros(n, bool) for letter in WANTED], 1)
    # The costs of the rest for each edit, by node.
    ways, costs = np.full((n, 5, 4), FAR), np.full((n, 5), FAR)
    ends = begins[1:] - 1
    costs[np.ix_(ends, [NOTHING, MORE])] = 0
    by_size = np.argsort(-sizes, kind="stable")
    for back in range(int(sizes.max(initial=0)) + 1):
        rows = ends[by_size[:np.searchsorted(-sizes[by_size], -back, side="right")]] - back
        if back:
            after = costs[rows + 1]
            ways[rows, :, 0] = COSTS[0] + after
            ways[rows, :, 2] = np.where(fits[rows], COSTS[2] + stays[rows, None] + after[:, NEXT], FAR)
            ways[rows, :, 3] = np.where(ADDS, COSTS[3] + stays[rows, None] + after[:, NEXT], FAR)
            costs[rows] = ways[rows].min(2)
        for _ in range(2):
            ways[rows, :, 1] = np.where(ADDS, COSTS[1] + costs[rows][:, NEXT], FAR)
            costs[rows] = np.minimum(costs[rows], ways[rows, :, 1])
    letters = np.where((ways == costs[:, :, None]) & (costs[:, :, None] < FAR), np.arange(4), 4).min(2)
    letters[letters == 4] = -1
    state = np.where(letters > 0, NEXT, np.arange(5))
    targets = 5 * (np.arange(n)[:, None] + (letters != 1) * (letters >= 0)) + state
    return costs.ravel(), letters.ravel(), targets.ravel(), begins


def least_edits(initials: list[str], faults: list[str]) -> list[tuple[int, str, list[tuple[int | None, str | None]]]]:
    """Cost, letters and outcome (place of the old turn, new role) of the cheapest edits, the first in alphabetical order.

    ``initials`` has a letter for each turn's role, ``faults`` one for its
    fault: b (blank), d (duplicate), t (truncated) or a dot.
    """
    costs, letters, targets, begins = _cheapest(initials, faults)
    ranks, pointers, reach = letters + 1, [targets], 1
    while reach < 2 * max(map(len, initials), default=0) + 3:
        pairs = ranks * (ranks.max() + 1) + ranks[pointers[-1]]
        ranks = np.unique(pairs, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
        reach *= 2
    starts = 5 * begins[:-1, None] + np.array([NOTHING, SYSTEM, USER])
    cheap = costs[starts] == costs[starts].min(1)[:, None]
    start = starts[np.arange(len(starts)), np.where(cheap, ranks[starts], ranks.max() + 1).argmin(1)]
    path = start[:, None]
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]], 1)
    found = []
    for row, nodes in enumerate(path):
        steps = letters[nodes]
        nodes, steps = nodes[:(steps >= 0).sum()], steps[steps >= 0]
        places, states = nodes // 5 - begins[row], nodes % 5
        roles = ["assistant" if state == ASSISTANT else "user" for state in states]
        plan = [(None if step == 1 else int(place), None if step == 2 else role)
                for step, place, role in zip(steps, places, roles) if step]
        found.append((int(costs[start[row]]), "".join(EDITS[step] for step in steps), plan))
    return found


def _edits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for initials, faults in batches:
        found: list = [None] * len(initials)
        # Those of similar length go together, so that a long one doesn't stretch the others.
        classes = initials.str.len().map(int.bit_length).to_numpy()
        for one in np.unique(classes):
            rows = np.flatnonzero(classes == one)
            for row, edits in zip(rows, least_edits(initials.iloc[rows].tolist(), faults.iloc[rows].tolist())):
                roles = initials.iloc[row]
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
                found[row] = (illegal, *edits[:2], [{"source": source, "role": role} for source, role in edits[2]])
        yield pd.DataFrame(found, columns=["illegal", "cost", "audit", "plan"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id of ``turns`` (conv_id, turn, role, text): its faults, the edits that mend it, and the result.

    Turns go by number, null first; equal numbers by role and text. A turn's
    first fault counts: ``blank``, ``duplicate`` (role and text stand earlier)
    or ``truncated`` (it doesn't end in ``.``, ``!`` or ``?``). ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.

    ``audit`` has a letter for each edit: K keeps a turn, R makes it a user's or an assistant's,
    D deletes it, I inserts an empty one. Blank and duplicate turns have to go.
    Of equally cheap edits (``cost``) the first in alphabetical order are taken.
    ``repaired`` holds the turns that result, as an array of role and text.

    ``conversations`` names more conversations, such as those without turns; these need no edits. Null roles and
    texts are empty; a null conv_id is a conversation of its own. A conversation
    has to fit into a task. No rows give none, and other columns are left out.
    """
    rows = turns.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(said == "", "b").when(again, "d").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("."))
    steps = rows.select("conv_id", F.struct("turn", "role", "text", again.alias("again"), fault.alias("fault")).alias("step"))
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    steps = steps.unionByName(ids.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    whole = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    numbers = F.filter("steps.turn", lambda turn: turn.isNotNull())
    count = lambda letter: F.size(F.filter("steps.fault", lambda fault: fault == letter)).cast("long")
    initials = F.array_join(F.transform("steps.role", lambda role: F.when(role == "", "-").otherwise(F.left(role, F.lit(1)))), "")
    edits = F.pandas_udf(_edits, PLAN)(initials, F.array_join("steps.fault", ""))

    def outcome(part):
        old = F.get("steps", part["source"])
        return F.struct(F.coalesce(part["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return whole.withColumn("edits", edits).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("b").alias("blank"), count("d").alias("duplicate"),
        count("t").alias("truncated"), "edits.illegal", "edits.cost", "edits.audit", F.transform("edits.plan", outcome).alias("repaired"))
