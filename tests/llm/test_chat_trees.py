from pyspark.sql import functions as F

from headway.llm.chat_trees import best_paths, format_conversations, linear_replies, read_learned, read_turns

# The chat turns in this file are made up.
MESSAGES = "tree long, node long, parent long, score double, role string, text string"


def read(done):
    rows = done.select("tree", "leaf", "text", read_turns(F.col("text")).alias("turns"), read_learned(F.col("text"), F.col("learned")).alias("learned"))
    return {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.learned) for r in rows.collect()}


def test_best_branches_become_conversations(spark):
    rows = [
        (1, 1, None, 0.0, "user", "q"), (1, 2, 1, 1.0, "assistant", "a"), (1, 3, 1, 5.0, "assistant", "b"),
        (1, 4, 2, 9.0, "user", "c"), (1, 5, 3, 1.0, "user", "d"), (1, 6, 3, None, "user", "e"),
        (2, 1, 99, 0.0, "user", "parent is missing"), (3, 1, 2, 0.0, "user", "circle"), (3, 2, 1, 0.0, "user", "circle"),
        (None, 1, None, 0.0, None, None), (None, 2, 1, 0.0, "assistant", ""),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    one = read(format_conversations(messages))
    assert one == {
        (1, 4): ([("user", "q"), ("assistant", "a"), ("user", "c")], ["a"]),
        (2, 1): ([("user", "parent is missing")], []),
        (None, 2): ([("", ""), ("assistant", "")], [""]),
    }
    two = read(format_conversations(messages, best=2))
    assert set(two) == {(1, 4), (1, 5), (2, 1), (None, 2)}


def test_control_strings_survive(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|x<", "|", "<", "<|n|>\n", "😀<|"]
    turns = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "a\n<|n|>", "x")], "c long, t long, r string, x string")
    found = read(format_conversations(linear_replies(turns, "c", "t", "r", "x")))
    assert found[1, len(texts)] == ([("assistant", t) for t in texts], texts)
    assert found[2, 1] == ([("a\n<|n|>", "x")], [])


def test_long_threads_take_few_joins(spark):
    rows = spark.range(1000).select(F.lit(1).alias("tree"), F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.lit(0.5).alias("score"))
    path = sorted((r.depth, r.node.node) for r in best_paths(rows).collect())
    assert path == [(i + 1, i) for i in range(1000)]
    assert best_paths(rows.limit(0)).count() == 0
