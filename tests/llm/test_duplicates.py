import random

import brute
import numpy as np

from feedpulse.llm import sketch
from feedpulse.llm.components import connected_components
from feedpulse.llm.lines import drop_repeated_lines
from feedpulse.llm.near_copies import group_near_copies
from feedpulse.llm.passages import remove_repeats
from feedpulse.llm.words import mix64

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "One  two"), (905, "\n\nalone here\n")]


def edited_copies(seed, n_groups=6, copies=7, words=90):
    """Invented texts with copies in which a few words are changed, dropped or added."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=45)
    rows = []
    for _ in range(n_groups):
        base = rng.choices(vocabulary, k=words) + shared * rng.randint(0, 1)
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(text))
                text[at : at + 1] = rng.choice([[], ["new"], [text[at], "more"]])
            lines = [" ".join(text[i : i + 15]) for i in range(0, len(text), 15)]
            rows.append((len(rows), "\n".join(lines)))
    return rows + ODD


def test_near_copies_match_all_pairs(documents):
    for seed in (1, 2):
        rows = edited_copies(seed)
        found = group_near_copies(documents(rows)).collect()
        assert sorted(map(tuple, found)) == brute.groups(rows)


def test_near_copies_of_an_empty_table(documents):
    assert group_near_copies(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert len({found[i] for i in range(41)}) == 1
    assert found[100] == found[101] != found[0]


def test_repeated_passages_match_brute_force(documents):
    rows = edited_copies(3)
    expected = brute.without_repeats(rows)
    assert sorted(map(tuple, remove_repeats(documents(rows)).collect())) == expected
    # A sketch far too small suspects nearly every window; the exact count sorts them out.
    assert sorted(map(tuple, remove_repeats(documents(rows), sketch_bits=14).collect())) == expected


def test_sketch_parts_follow_the_amount_of_text(documents, monkeypatch):
    monkeypatch.setattr(sketch, "_PART_BYTES", 1000)
    hashes = mix64(np.arange(2000, dtype=np.uint64))

    def hashes_of(batch):
        for _ in range(batch.num_rows):
            yield hashes

    levels = sketch.count_levels(documents([(1, "w " * 300_000), (2, None)]).select("text"), hashes_of)
    assert levels._parts == 1024
    assert levels.at_least(hashes, 2).all()


def test_a_passage_repeated_inside_one_document_goes(documents):
    passage = " ".join(f"p{i}" for i in range(35))
    row = remove_repeats(documents([(1, f"{passage} middle {passage} end")])).first()
    assert (row["text"], row["n_words"], row["n_removed"]) == ("middle end", 72, 70)


def test_repeated_lines_match_brute_force(documents):
    rows = edited_copies(4)
    frame = documents(rows)
    found = drop_repeated_lines(frame)
    assert found.columns == [*frame.columns, "n_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute.without_repeated_lines(rows)


def test_equal_rows_keep_the_same_lines(documents):
    found = drop_repeated_lines(documents([(1, "a line\nanother"), (1, "a line\nanother"), (2, "a line")])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(1, "a line\nanother"), (1, "a line\nanother"), (2, "")]


def test_lines_are_compared_without_joining_them(spark, documents):
    rows = edited_copies(5)
    frame = documents(rows)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        found = drop_repeated_lines(frame)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r["doc_id"]: r["text"] for r in found.collect()} == brute.without_repeated_lines(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the documents themselves are joined, with the lines that stay in them.
    assert plan.count("SortMergeJoin") == 1
