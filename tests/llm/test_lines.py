"""Line removal against comparing every pair of lines."""

import random

from clickcast.llm import line_dedup


def made_up_docs(seed=6):
    """Invented documents whose lines are copied with few or many changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(200)]
    bases = [rng.choices(vocabulary, k=rng.choice([2, 5, 8, 30, 80])) for _ in range(25)]
    docs = [(-5, None, 1), (-4, "", 1), (-3, "\n\n", 1)]
    for doc in range(90):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs.append((doc, "\n".join(lines), 1))
    rng.shuffle(docs)
    return docs


def brute_force(docs, percent):
    sets, component = {}, {}
    for doc, text, _ in docs:
        for no, line in enumerate((text or "").split("\n")):
            w = line.split(" ")
            if line:
                sets[doc, no] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    component = {k: k for k in sets}

    def top(k):
        while component[k] != k:
            k = component[k]
        return k
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                component[y] = x
    gone = {k for k in keys if top(k) != k}
    return {d: None if t is None else "\n".join(x for no, x in enumerate(t.split("\n")) if (d, no) not in gone) for d, t, _ in docs}


def test_removed_lines_equal_brute_force(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "doc_id long, text string, id int")
    out = line_dedup.remove_repeated_lines(frame).collect()
    want = brute_force(docs, 80)
    assert {r.doc_id: r.text for r in out} == want
    assert sum(r.removed_lines for r in out) > 50


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lines_match_equal_ones_whatever_parts_their_words(spark):
    rows = [(1, "Contents\n\na\tb\tc\td\te\tf\n没有空格的一行文字"), (2, "contents\n\n Contents\r\na b c d e f"), (3, "没有空格的一行文字\n\nContents page")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in out} == {1: (rows[0][1], 0), 2: ("contents\n", 2), 3: ("\nContents page", 1)}


def test_clashing_columns_and_a_text_of_many_repeated_lines(spark):
    rows = [(1, "a line\nanother line", "x", 5), (2, "a line\n" * 60_000 + "the last one", "y", 6)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed string, removed_lines int"))
    assert out.columns == ["doc_id", "text", "removed", "removed_lines"]
    assert {tuple(r) for r in out.collect()} == {(1, rows[0][1], "x", 0), (2, "the last one", "y", 60_000)}


def test_whole_texts_do_not_move_for_few_repeated_lines(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string, id int")
    plan = line_dedup.remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
