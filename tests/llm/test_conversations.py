"""The conversation trie against one built turn by turn from made-up chats."""

import hashlib
import random
import re
from collections import defaultdict

from countwise.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, more_ids=()):
    turns = defaultdict(list, {k: [] for k in more_ids})
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv_id].append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for conv_id in sorted(turns):
        for d in range(len(turns[conv_id]) + 1):
            members[tuple(turns[conv_id][:d])].append(conv_id)
            if d:
                below[tuple(turns[conv_id][:d - 1])].add(tuple(turns[conv_id][:d]))
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in below[node])
        ends = ",".join(str(k) for k in members[node] if len(turns[k]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows_of(frame):
    rows = [tuple(row) for row in frame.collect()]
    assert len(rows) == len({*rows})
    return {*rows}


def test_equals_a_trie_built_turn_by_turn(spark):
    rng, rows = random.Random(4), []
    for conv_id in range(60):
        text = "x"
        for turn in range(rng.choice([1, 2, 3, 5, 8, 9, 40])):
            text = rng.choice(["yes", "no  it isn't\n", " ", "Ja, 好 ", None]) if turn % 3 else "the same again"
            rows.append((conv_id, turn, rng.choice(["user", "user", None]) if turn > 4 else "user", text, "other"))
    # A frequent conversation, one without turn numbers, one that others begin with, repeated rows.
    rows += [(100 + k, t, "user", f"turn {t}", None) for k in range(40) for t in range(3)]
    rows += [(200, None, None, None, None), (201, 0, "user", "turn 0", None), (202, 5, "user", "a", None), (202, 5, "user", "a", None)]
    rows += [(300, t, "user", f"{t} of a long talk", None) for t in range(130)]
    rng.shuffle(rows)
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(rows)


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert rows_of(prefix_trie(nothing, ids)) == plain_trie([], [3, 7])
    rows = [(3, 0, "user", "only one says a thing", None)]
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(rows, [3, 7])
