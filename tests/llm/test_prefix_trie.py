"""The prefix trie of conversations against a plain count of all their openings."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from rosterlens.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_nodes(rows):
    """The trie by counting: every opening of every conversation, one by one."""
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(own[conv])] for conv in own}
    built = {}
    for conv in turns:
        h = zlib.crc32(str(conv).encode()) % 4
        built[conv] = tuple(turns.get(conv - conv % 20, [])[:h] + turns[conv][h:])
    members = collections.defaultdict(list)
    for conv, path in built.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(WORD.findall(path[-1][1])) if path else 0
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(built[c]) == len(path)).encode()).hexdigest())
        for path, convs in members.items()
    )


def made_up_rows(seed, conversations):
    """Made-up chat turns with few different texts, so that many openings are shared; some rows repeat or lack a value."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(400), conversations):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9])):
            text = rng.choice(["hello there", "hello  there", "", None, "one\ttwo\x0bthree", "\u00e5 \u00a0b"])
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", "assistant", None]), text))
    return rows + rng.sample(rows, len(rows) // 10)


@pytest.mark.parametrize("block_turns", [10_000, 40])
def test_equals_a_count_of_all_openings(spark, tmp_path, block_turns):
    copies = [(conv, turn, "user", "the same") for conv in range(1000, 1130) for turn in range(6)]
    rows = made_up_rows(1, 120) + copies
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    built = prefix_trie.with_family_openings(prefix_trie.conversation_turns(table))
    got = prefix_trie.prefix_trie(built, block_turns, task_turns=10_000)
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(expected_nodes(rows), key=key)


def test_no_conversations_and_none_with_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turns array<struct<digest: string, words: int>>")
    assert prefix_trie.prefix_trie(turns).count() == 0
    bare = spark.createDataFrame([(5, []), (3, [])], turns.schema)
    assert [tuple(r) for r in prefix_trie.prefix_trie(bare).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
