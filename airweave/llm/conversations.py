"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn.  Turns may be kept, given another role, deleted or inserted.
The cheapest edits follow from cost vectors: for each state in which the turns
before may have left the conversation, what the rest costs at least.

Less their smallest entry, only few such vectors exist.  So tables made once tell
how every possible block of ``BLOCK`` turns changes each of them, and a
conversation is read from its end, one look-up per block.  Each block is then
expanded backward into the vectors between its turns, from which the edits are
chosen from the first turn on; among equally cheap edits the same ones always win.

Turns are dealt to tasks in chunks of equal size, so a conversation of any length
is repaired in parallel: a chunk first tells what it makes of every vector and
state, and these small answers, put together, give each chunk its own.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.sample_sort import with_ranks
from airweave.llm.tables import stored

CHUNK_ROWS = 8192
BLOCK = 4
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# What the turns so far end with, and where each role of a kept turn leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EXPECTED = [USER, USER, ASSISTANT, USER]
AT_END = (0, 2 * INSERT, INSERT, 0)
MISSING = ["", "II", "I", ""]

# A turn's symbol: three times its role's place here, plus its fault's place.
INITIALS = ["s", "u", "a", ""]
FAULTS = ["", "truncated", "must go"]
NO_TURN = len(INITIALS) * len(FAULTS)
SYMBOLS = NO_TURN + 1
WHITE = " \t\n\x0b\f\r"


class Tables(NamedTuple):
    before: np.ndarray  # vector after a turn, its symbol -> vector before it
    block: np.ndarray  # the same for a block, its code being a number in base SYMBOLS
    edits: np.ndarray  # vector after, symbol, state before -> letters
    state: np.ndarray  # vector after, symbol, state before -> state after


def _turn(after: tuple, symbol: int) -> tuple[tuple, list[str], list[int]]:
    """Costs before a turn, and per state the cheapest edits up to it and the state after them."""
    if symbol == NO_TURN:
        return after, [""] * 4, list(range(4))
    initial, fault = INITIALS[symbol // 3], FAULTS[symbol % 3]
    more = TRUNCATED if fault == "truncated" else 0
    options = []
    for q in range(4):
        ways = {"D": (DELETE + after[q], q)}
        if fault != "must go":
            ways["R"] = (REROLE + more + after[EXPECTED[q]], EXPECTED[q])
            if (q, initial) in FOLLOWS:
                ways["K"] = (more + after[FOLLOWS[q, initial]], FOLLOWS[q, initial])
        options.append(ways)
    costs = [min(c for c, _ in ways.values()) for ways in options]
    for _ in range(4):
        costs = [min(c, INSERT + costs[EXPECTED[q]]) for q, c in enumerate(costs)]
    letters, ends = [], []
    for q in range(4):
        made = ""
        while True:
            ways = options[q] | {"I": (INSERT + costs[EXPECTED[q]], EXPECTED[q])}
            edit = min(e for e, (c, _) in ways.items() if c == costs[q])
            made, q = made + edit, ways[edit][1]
            if edit != "I":
                break
        letters.append(made)
        ends.append(q)
    return tuple(c - min(costs) for c in costs), letters, ends


@cache
def tables() -> Tables:
    """The tables of all vectors that any conversation can lead to; number 0 is that of its end."""
    known, rows = [AT_END], []
    for vector in known:  # which the loop extends
        rows.append([_turn(vector, symbol) for symbol in range(SYMBOLS)])
        known += {v: None for v, _, _ in rows[-1] if v not in known}
    before = np.array([[known.index(v) for v, _, _ in row] for row in rows])
    block = np.arange(len(known))[:, None]
    for _ in range(BLOCK):  # the block's first turn is read last and is its code's highest digit
        block = np.concatenate([before[block, symbol] for symbol in range(SYMBOLS)], axis=1)
    edits, state = (np.array([[turn[k] for turn in row] for row in rows], object) for k in (1, 2))
    return Tables(before, block, edits, state.astype(int))


def _blocks(symbols: np.ndarray, after: np.ndarray | int) -> tuple[np.ndarray, list, np.ndarray | int]:
    """The symbols by block, the vector after each block, and the one before them all."""
    blocks = np.append(symbols, [NO_TURN] * (-len(symbols) % BLOCK)).astype(int).reshape(-1, BLOCK)
    codes, ends = blocks @ SYMBOLS ** np.arange(BLOCK)[::-1], []
    for code in codes[::-1]:
        ends.append(after)
        after = tables().block[after, code]
    return blocks, ends[::-1], after


def _vectors(blocks: np.ndarray, ends: list) -> list:
    """Each turn's symbol with the vector after it: every block expanded backward from its end."""
    found = []
    for block, after in zip(blocks, ends, strict=True):
        inner = []
        for symbol in block[::-1]:
            inner.append((symbol, after))
            after = tables().before[after, symbol]
        found += inner[::-1]
    return found


def _pieces(chunk: pd.DataFrame) -> list[slice]:
    """The rows of each conversation in a chunk."""
    conversation = pd.factorize(chunk["conv"], use_na_sentinel=False)[0]
    cuts = np.flatnonzero(np.diff(conversation)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(chunk)], strict=True)]


def _answers(chunk: pd.DataFrame) -> pd.DataFrame:
    """For a chunk's first and last conversation, which others may continue: the
    vector before it for each one after it, and each state's next one."""
    chunk, rows = chunk.sort_values("rank", ignore_index=True), []
    pieces = _pieces(chunk)
    for piece in pieces[:1] + pieces[1:][-1:]:
        own = chunk.iloc[piece]
        every = np.arange(len(tables().before))
        blocks, ends, before = _blocks(own["symbol"].to_numpy(), every)
        state = np.tile(np.arange(4), (len(every), 1))
        for symbol, after in _vectors(blocks, ends):
            state = tables().state[after[:, None], symbol, state]
        last = int(own["symbol"].iloc[-1]) // 3
        rows.append((own["conv"].iloc[0], own["chunk"].iloc[0], own["rank"].iloc[0], last, before, state.ravel()))
    return pd.DataFrame(rows, columns=["conv", "chunk", "rank", "last", "before", "state"])


def _joined(answers: pd.DataFrame) -> pd.DataFrame:
    """The vector after each piece of one conversation, and the state before it."""
    pieces, after, state = answers.sort_values("rank", ignore_index=True), 0, START
    afters = []
    for before in pieces["before"][::-1]:
        afters.append(after)
        after = before[after]
    pieces["after"], states = afters[::-1], []
    for table, after in zip(pieces["state"], pieces["after"], strict=True):
        states.append(state)
        state = table[4 * after + state]
    pieces["state"], pieces["previous"] = states, pieces["last"].shift(fill_value=-1)
    pieces["ends"] = pieces.index == len(pieces) - 1
    return pieces[["chunk", "rank", "after", "state", "previous", "ends"]]


def _traced(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The edits of every turn of a chunk, up to and with the turn itself."""
    chunk, rows = chunk.sort_values("rank", ignore_index=True), []
    context = {r.rank: r for r in known.itertuples(index=False)}
    for piece in _pieces(chunk):
        own = chunk["symbol"].to_numpy()[piece]
        after, state, previous, ends = 0, START, -1, True
        if (edge := context.get(chunk["rank"].iloc[piece.start])) is not None:
            after, state, previous, ends = edge.after, edge.state, edge.previous, edge.ends
        blocks, vectors, _ = _blocks(own, after)
        for symbol, after in _vectors(blocks, vectors)[: len(own)]:
            edits, becomes = tables().edits[after, symbol, state], ""
            for edit in edits:
                if edit in "IR":
                    state = EXPECTED[state]
                    becomes += " sua"[state]
                elif edit == "K":
                    state = FOLLOWS[state, INITIALS[symbol // 3]]
                    becomes += " "
                else:
                    becomes += " "
            pair = INITIALS[previous] + INITIALS[symbol // 3] if previous >= 0 else "ua"
            rows.append([edits, becomes, pair not in ("su", "ua", "au")])
            previous = symbol // 3
        if ends:
            rows[-1][0] += MISSING[state]
            rows[-1][1] += "ua"[-len(MISSING[state]) :] if MISSING[state] else ""
    made = pd.DataFrame(rows, columns=["edits", "becomes", "illegal"])
    return pd.concat([chunk[["row", "rank"]], made], axis=1)


def repair(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id, turn, role, text`` as they came, and what to do with it.

    ``rank`` is the turn's place in the order of conversations and turns: null
    turns first, equal ones by role and text.  ``fault`` is ``blank`` (no
    text), ``duplicate`` (an earlier turn has its role and text), ``truncated``
    (it does not end in a full stop, question or exclamation mark) or null.
    ``edits`` holds a letter for each edit: ``K`` keeps the turn, ``R`` gives it
    another role, ``D`` deletes it, ``I`` inserts one without text before it, or
    at the conversation's end after it.  ``becomes`` holds the role that each
    edit gives, ``u`` or ``a``, else a space.  ``illegal`` tells that the turn's role
    must not follow the one before.  A null role or text counts as an empty one.
    Null conversation ids are one conversation; repeated rows are duplicates.  An
    empty table gives no rows.
    """
    said = conversations.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    turns = stored(said, "conversation-turns")
    spoken, told = F.coalesce("role", F.lit("")), F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    short = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", spoken.alias("role"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "row",
        F.when(told == "", "blank").when(~F.right(told, F.lit(1)).isin(".", "!", "?"), "truncated").alias("seen"),
    )
    firsts = short.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("at")).select("at.row")
    repeated = F.when((F.col("seen") == "blank").eqNullSafe(True), "blank").when(F.col("first").isNull(), "duplicate")
    judged = short.join(firsts.withColumn("first", F.lit(True)), "row", "left").withColumn("fault", F.coalesce(repeated, "seen"))
    initial = sum((F.when(F.left("role", F.lit(1)) == x, i).otherwise(0) for i, x in enumerate("ua", 1)), F.lit(0))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), initial).otherwise(INITIALS.index(""))
    fault = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    judged = stored(judged.select("conv", "turn", "role", "digest", "row", "fault", (3 * initial + fault).alias("symbol")), "conversation-faults")
    placed = with_ranks(judged, ["conv", "turn", "role", "digest", "row"])
    chunk = F.floor(F.col("rank") / CHUNK_ROWS)
    placed = stored(placed.select("conv", "row", "rank", "symbol", "fault", chunk.alias("chunk")), "conversation-order")
    symbols = placed.drop("fault").groupBy("chunk")
    answers = symbols.applyInPandas(_answers, "conv string, chunk long, rank long, last int, before array<int>, state array<int>")
    known = answers.groupBy("conv").applyInPandas(_joined, "chunk long, rank long, after int, state int, previous int, ends boolean")
    edits = symbols.cogroup(known.groupBy("chunk")).applyInPandas(_traced, "row long, rank long, edits string, becomes string, illegal boolean")
    return turns.join(edits, "row").join(placed.select("row", "fault"), "row").drop("row")


def costs() -> F.Column:
    """What a turn's edits cost, and that it stays truncated."""
    spent = sum(c * F.regexp_count("edits", F.lit(e)) for e, c in {"D": DELETE, "I": INSERT, "R": REROLE}.items())
    stays = (F.col("fault") == "truncated").eqNullSafe(True) & ~F.contains("edits", F.lit("D"))
    return spent + F.when(stays, TRUNCATED).otherwise(0)


def repaired(turns: DataFrame) -> DataFrame:
    """The sound conversations that the edits of ``repair`` make.

    ``conv_id, rank, step, turn, role, text``; ``rank`` and ``step`` give the
    order, and an inserted turn has no number.
    """
    each = turns.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).filter("edit not in ('D', '')")
    new = F.when(F.substring("becomes", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    inserted = F.col("edit") == "I"
    return each.select(
        "conv_id", "rank", "step", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.col("edit") == "K", F.coalesce("role", F.lit(""))).otherwise(new).alias("role"),
        F.when(inserted, "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )
