"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from rowferry.llm import jobs, prefix_trie
from rowferry.llm.prefix_trie import build_trie, number_turns
from rowferry.llm.time_forward import SpillingQueue
from tests.llm.support import TURN_SCHEMA, read_rows, with_conflicting_columns
from tests.support import to_multiset


def brute_force(conversations: dict[int | None, list[tuple[str, str]]]) -> list[tuple]:
    node_ids = {}
    nodes = [{"depth": 0, "parent": None, "words": 0, "members": [], "ends": []}]
    for conv_id, turns in conversations.items():
        node_id = 0
        for depth, (role, text) in enumerate(turns, 1):
            nodes[node_id]["members"].append(conv_id)
            parent_id = node_id
            node_id = node_ids.setdefault((node_id, role, text), len(nodes))
            if node_id == len(nodes):
                word_count = len(text.encode().split())
                nodes.append(
                    {
                        "depth": depth,
                        "parent": nodes[parent_id],
                        "words": word_count,
                        "members": [],
                        "ends": [],
                    }
                )
        nodes[node_id]["members"].append(conv_id)
        nodes[node_id]["ends"].append(conv_id)

    def min_conv_id(node: dict | None) -> int | None:
        return min(set(node["members"]) - {None}, default=None) if node else None

    expected = []
    for node in reversed(nodes if conversations else []):
        children, conv_count = node.get("below", []), len(node["members"])
        leaf_count = sum(child[0] for child in children) or 1
        saved_tokens = (
            sum(child[1] for child in children) + (conv_count - 1) * node["words"]
        )
        if node["parent"]:
            node["parent"].setdefault("below", []).append((leaf_count, saved_tokens))
        ends_sha256 = sha256(
            ",".join(map(str, sorted(set(node["ends"]) - {None}))).encode()
        ).hexdigest()
        expected.append(
            (
                min_conv_id(node),
                node["depth"],
                min_conv_id(node["parent"]),
                conv_count,
                len(children),
                leaf_count,
                saved_tokens,
                ends_sha256,
            )
        )
    return expected


def flatten_conversations(conversations: dict) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


def generate_conversations(seed: int, count: int) -> dict:
    rng = Random(seed)
    messages = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "one two three"),
    ]
    return {
        97 * n: rng.choices(messages, [6, 2, 1], k=rng.randint(1, 12))
        for n in range(count)
    }


def test_small_trie_matches_hand_computed_result(frame):
    hello = ("user", "hello you")
    rows = flatten_conversations(
        {
            10: [hello, ("bot", "a")],
            9: [hello, ("bot", "a")],
            11: [hello],
            12: [("user", "bye")],
        }
    )

    trie = build_trie(frame(TURN_SCHEMA, rows), all_ids=frame("id bigint", [3, 9]))

    digests = {
        ids: sha256(ids.encode()).hexdigest() for ids in ("3", "11", "9,10", "12")
    }
    assert to_multiset(jobs.build_trie_report(trie)) == to_multiset(
        [
            (3, 0, None, 5, 2, 2, 5, digests["3"]),
            (9, 1, 3, 3, 1, 1, 5, digests["11"]),
            (9, 2, 9, 2, 0, 1, 1, digests["9,10"]),
            (12, 1, 3, 1, 0, 1, 0, digests["12"]),
        ]
    )
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert to_multiset(end_depths_df) == to_multiset(
        [(3, 0), (9, 2), (10, 2), (11, 1), (12, 1)]
    )


def test_job_matches_brute_force(spark, sample_data):
    conversations = defaultdict(list)
    for row in sorted(
        read_rows(sample_data, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))

    assert to_multiset(jobs.shared_openings(spark, sample_data)) == to_multiset(
        brute_force(conversations)
    )


def test_small_shards_and_queues_match_brute_force(frame, many_partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_SHARDS_PER_PARTITION", 10**6)
    conversations = generate_conversations(1, 300)

    trie = build_trie(
        frame(TURN_SCHEMA, flatten_conversations(conversations)),
        smallest_shard=3,
        queue_entries=1,
    )

    assert to_multiset(jobs.build_trie_report(trie)) == to_multiset(
        brute_force(conversations)
    )


def test_handles_edge_case_rows_and_long_conversations(frame):
    long_text = "word " * 200_000
    long_conversation = [("user", f"turn {turn % 7}") for turn in range(3000)]
    rows = [
        (1, 5, None, None),
        (1, None, "user", "first"),
        (2, -3, "user", "first"),
        (2, 2**40, "", ""),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 0, "user", long_text),
        (4, 0, "user", long_text),
        (None, 0, "user", "first"),
    ]
    rows += [
        (5, 0, "b", "c"),
        (5, 0, "a:b", "c"),
        (6, 0, "a", "b:c"),
        *flatten_conversations({7: long_conversation, 8: long_conversation[:2500]}),
    ]
    conversations = {
        1: [("user", "first"), ("", "")],
        2: [("user", "first"), ("", "")],
        None: [("user", "first")],
    }
    conversations |= {
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
        5: [("a:b", "c"), ("b", "c")],
        6: [("a", "b:c")],
    }

    trie = build_trie(with_conflicting_columns(frame(TURN_SCHEMA, rows)))

    assert to_multiset(jobs.build_trie_report(trie)) == to_multiset(
        brute_force(conversations | {7: long_conversation, 8: long_conversation[:2500]})
    )


def test_common_prefixes_and_long_conversations_are_split_across_shards(frame):
    conversations = {
        n: [("user", "hi" if n % 3 == 0 else f"hi {n}"), ("bot", f"answer {n}")]
        for n in range(900)
    }
    conversations[900] = [("user", str(turn)) for turn in range(900)]
    steps_df = prefix_trie._build_steps(
        frame(TURN_SCHEMA, flatten_conversations(conversations)),
        None,
        ["conv_id", "turn", "role", "text"],
    )

    nodes_df = prefix_trie._build_nodes(
        prefix_trie._build_paths(steps_df, levels=50), crowd=50
    )

    assert nodes_df.groupBy("shard").count().agg(F.max("count")).first()[0] == 50


@pytest.mark.parametrize("turns_per_window", [2, 100])
def test_sparse_turn_numbers_are_renumbered_consecutively(
    frame, monkeypatch, turns_per_window
):
    monkeypatch.setattr(prefix_trie, "_TURNS_PER_WINDOW", turns_per_window)
    rows = [
        (1, 2**20, "", "d"),
        (1, -1, "", "b"),
        (1, None, "", "a"),
        (1, 2**20, "", "c"),
        (2, 7, "", "a"),
    ]

    numbered_df = number_turns(frame(TURN_SCHEMA, rows), "conv_id", "turn", ["text"])

    assert to_multiset(numbered_df.select("text", "depth", "length")) == to_multiset(
        [*zip("abcd", range(1, 5), [4] * 4), ("a", 1, 1)]
    )


def test_duplicate_rows_with_null_keys_are_ranked_without_skew(spark, many_partitions):
    columns = [
        "if(id % 3 = 0, NULL, id) AS conv_id",
        "int(NULL) AS turn",
        "'again' AS text",
    ]
    turns_df = spark.range(60_000, numPartitions=8).selectExpr(*columns)

    numbered = (
        number_turns(turns_df, "conv_id", "turn", ["text"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )

    null_id_rows = numbered.filter(numbered["conv_id"].is_null())
    assert to_multiset(null_id_rows.select(["depth", "length"])) == to_multiset(
        [(depth, 20_000) for depth in range(1, 20_001)]
    )
    assert (
        numbered.num_rows == 60_000
        and max(to_multiset(numbered.select(["task"])).values()) < 7000
    )


@pytest.mark.parametrize("capacity", [2, 1500, 10_000])
def test_queue_delivers_messages_when_due_and_removes_spill_files(tmp_path, capacity):
    rng = Random(0)
    queue = SpillingQueue(f"file:{tmp_path}", capacity)
    pending = defaultdict(list)
    for now in range(400):
        assert sorted(queue.pop_due((now,))) == sorted(pending.pop(now, []))
        for message in range(30 if now < 399 else 0):
            due = rng.randrange(now + 1, 400)
            queue.push((due,), (now, message))
            pending[due].append((now, message))

    assert (queue.spills > 0) == (capacity < 10_000)
    assert not pending and not list(tmp_path.iterdir())
