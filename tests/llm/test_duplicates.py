import random
import re

import numpy as np

from cuewise.llm.components import component_labels
from cuewise.llm.fingerprints import fingerprint_report, with_next
from cuewise.llm.jaccard_join import keep_one_of_each_group, least_apart, near_duplicate_groups, shingle_sizes
from cuewise.llm.line_dedup import COUNTED_BITS, WIDE_MARKS, drop_repeated_lines, line_keys


def shingle_set(text):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_groups(texts):
    sets = {i: shingle_set(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited_copies():
    """Made-up texts of all sizes with exact copies, edited copies and chains of edits."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One  two", 5: "one two three"}
    while len(texts) < 260:
        words = [word() for _ in range(draw.choice([6, 8, 10, 12, 14, 30, 120]))]
        for _ in range(draw.randint(1, 6)):
            texts[len(texts)] = " ".join(words)
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = word()
            if draw.random() < 0.3:
                words.append(word())
    return texts


def test_groups_equal_brute_force(documents):
    texts = edited_copies()
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicate_groups(documents(texts)).collect()}
    assert found == brute_force_groups(texts)


def test_sketches_tell_sets_apart(documents):
    # Made-up texts: a first one, one with a word replaced, its first two thirds, and unrelated ones.
    first = [f"a{i}" for i in range(300)]
    texts = [first, [*first[:100], "x", *first[101:]], first[:200], *([f"{c}{i}" for i in range(n)] for c, n in zip("bcde", (40, 250, 300, 400), strict=True))]
    rows = {row["doc_id"]: row for row in shingle_sizes(documents({i: " ".join(words) for i, words in enumerate(texts)})).collect()}
    apart = {i: least_apart(rows[0]["sketch"], rows[i]["sketch"]) for i in rows}
    assert apart[0] == 0 and 0 < apart[1] <= 10 and apart[2] <= 100
    # Sets of 296 and 246 to 396 shingles that link differ in a seventh of both at most.
    assert all(apart[i] > (296 + rows[i]["n"]) / 7 for i in range(4, 7))


def test_one_of_each_group_stays(documents):
    docs = documents({1: "a b c d e f", 2: "a b c d e f", 3: None, 4: "x y"})
    kept = keep_one_of_each_group(docs.unionByName(docs.where("doc_id = 4")))
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3, 4, 4]
    assert kept.columns == docs.columns


def test_no_documents(documents):
    assert near_duplicate_groups(documents({})).count() == 0
    assert drop_repeated_lines(documents({})).count() == 0
    assert fingerprint_report(documents({})).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b")
    assert {row["label"] for row in component_labels(links).collect()} == {1}


def test_repeated_lines(documents):
    line = "the quick brown fox jumps over the lazy dog again today"
    texts = {1: f"{line}\nof it", 2: f"new words here\n{line.replace('fox', 'cat')}\nof it", 3: f"{line} now\nnew  Words here",
             4: line.replace("fox", "cat").replace("dog", "cow"), 5: None, 6: "", 7: " ".join(reversed(line.split()))}
    rows = {row["doc_id"]: (row["text"], row["dropped_lines"]) for row in drop_repeated_lines(documents(texts)).collect()}
    assert rows == {1: (texts[1], 0), 2: ("new words here\nof it", 1), 3: ("", 2), 4: ("", 1), 5: (None, 0), 6: ("", 0),
                    7: (texts[7], 0)}


def words_apart(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_long_lines_may_differ_by_a_tenth(documents):
    # Made-up lines with words replaced, added and removed.
    draw = random.Random(7)
    word = lambda: draw.choice(["the", "of", "".join(draw.choices("abcdefgh", k=3))])
    lines = []
    for size in [18, 20, 22, 29, 30, 45, 60, 111] * 4:
        first = [word() for _ in range(size)]
        for changes in (0, 1, 2, size // 10, size // 10 + 1, size // 8 + 1):
            words = list(first)
            for _ in range(changes):
                at = draw.randrange(len(words))
                words[at : at + draw.choice([0, 1, 1])] = draw.choice([[], [word()], [word()]])
            lines.append(words)
    expected = {i for i, one in enumerate(lines) if any(
        words_apart(one, other) <= max(len(one), len(other)) // 10 for other in lines[i // 6 * 6 : i])}
    rows = drop_repeated_lines(documents({i: " ".join(words) for i, words in enumerate(lines)})).collect()
    assert {row["doc_id"] for row in rows if row["dropped_lines"]} == expected


def test_short_lines_may_differ_by_a_word(documents):
    # Made-up lines of 1 to 19 words.
    draw = random.Random(8)
    lines = []
    for size in [*range(1, 20)] * 2:
        first = draw.choices("a b c d e f g h i j".split(), k=size)
        for changes in (0, 0, 1, 1, 2):
            words = list(first)
            for _ in range(changes):
                at = draw.randrange(size)
                words[at : at + draw.choice([0, 1])] = [draw.choice("xyz")]
            lines.append(words)
    near = lambda one, other: one == other or max(len(one), len(other)) >= 10 and min(len(one), len(other)) >= 10 and words_apart(one, other) <= 1
    expected = {i for i, one in enumerate(lines) if len(one) >= 3 and len(one) < 19 and any(near(one, other) for other in lines[:i])}
    rows = drop_repeated_lines(documents({i: " ".join(words) for i, words in enumerate(lines)})).collect()
    assert {row["doc_id"] for row in rows if row["dropped_lines"] and len(lines[row["doc_id"]]) < 19} == expected


def test_sketches_tell_long_lines_apart(documents):
    # Made-up lines of 300 words: a first one, one with three words replaced, and unrelated ones.
    first = [f"a{i}" for i in range(300)]
    texts = [first, [*first[:100], "x", "y", "z", *first[103:]], *([f"{c}{i}" for i in range(300)] for c in "bcdef"), first[:20]]
    rows = line_keys(documents({i: " ".join(words) for i, words in enumerate(texts)}), np.zeros(1 << COUNTED_BITS)).collect()
    marks = {row["doc_id"]: [row[name] for name in WIDE_MARKS] for row in rows}
    apart = lambda i: sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(marks[0], marks[i], strict=True))
    assert apart(1) <= 2 * 3
    assert all(apart(i) > 2 * 30 for i in range(2, 7))
    assert marks[7] == [None] * 3


def test_very_long_and_repetitive_lines(documents):
    long = " ".join(f"w{i % 70000}" for i in range(100000))
    texts = {1: long, 2: long.replace("w5 ", "x "), 3: "a " * 3000, 4: "b " * 3000, 5: "a " * 2900 + "c " * 100}
    rows = drop_repeated_lines(documents(texts)).collect()
    assert {row["doc_id"] for row in rows if row["dropped_lines"]} == {2, 5}


def test_fingerprints(documents):
    long = " ".join(f"w{i}" for i in range(400))
    texts = {1: long, 5000: long, 9000: None, 20000: "a", 3_000_000: long + " more"}
    rows = {row["doc_id"]: row for row in fingerprint_report(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[1]["fingerprint"] == rows[5000]["fingerprint"] and rows[1]["near_next"] == 1
    assert rows[3_000_000]["near_next"] > 0.9  # the first document follows the last
    assert abs(rows[5000]["near_edited"] - 0.5) < 0.15  # what it keeps is half of its text
    assert rows[20000]["near_edited"] == 1 and rows[9000]["n_chars"] == 0


def test_next_row_by_key(spark):
    # Close keys, gaps, a far key, a repeated first row of a group, a null text and a null key.
    keys = [*range(1000, 2100), 5000, 1024, 3_000_000, 3_000_001]
    docs = spark.createDataFrame([(k, None if k == 5000 else f"t{k}") for k in keys] + [(None, "no key")], "k long, text string")
    found = [tuple(row) for row in with_next(docs, "k", ["k", "text"]).select("k", "text", "next_k", "next_text").collect()]
    ordered = sorted(keys)
    text = lambda k: None if k == 5000 else f"t{k}"
    expected = [(k, text(k), after, text(after)) for k, after in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted(found, key=str) == sorted([*expected, (None, "no key", None, None)], key=str)


def test_fingerprints_shuffle_texts_once(documents):
    report = fingerprint_report(documents({i: f"text {i}" for i in range(3000)}))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
