"""Phrases, packing and vector codes against plain Python versions, on small invented rows."""

import bisect
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from feedpulse.llm import packing, phrases, vector_codes


def _phrases(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in (1, 2, 3, 4) for i in range(len(found) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inside = {
        (lang, p[i : i + k])
        for (lang, p), n in frequent.items()
        for k in range(2, len(p))
        for i in range(len(p) - k + 1)
        if 100 * n >= 80 * frequent[lang, p[i : i + k]]
    }
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted(
        (lang, rank, p, -a, left, right, words[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    )


def test_phrases_match_plain_counting(spark):
    rng = random.Random(5)
    sets = ["new york city hall", "New York", "the", "a b a b a b", "ice cream", "of the", "Ünter", "x\ty"]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice([" ", ", ", "\n", "  "]).join(rng.choices(sets, k=30))) for i in range(120)]
    rows += [(200 + i, "en", rows[0][2]) for i in range(40)] + [(300, None, None), (301, "en", ""), (302, "en", " .,;\n"), (303, "en", "one " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "'x' AS phrase", "1 AS count")
    for top in (2000, 3):
        expected = _phrases([(lang, text) for _, lang, text in rows], 30, top)
        assert len(expected) > 5
        assert sorted(map(tuple, phrases.collocations(frame, top=top).collect())) == expected


def test_phrases_of_an_empty_table(documents):
    assert phrases.collocations(documents([])).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 3 * 10**15
    counts = spark.createDataFrame(
        [("en", "a b", 2, many), ("en", "a", 1, many + 1), ("en", "b", 1, many + 2)], "lang string, phrase string, n_words int, count long"
    )
    totals = spark.createDataFrame([("en", 4 * many)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda documents, least: (counts, totals))
    assert phrases.collocations(None).first()["score"] == 2_000_000 * many // (2 * many + 3)


def _sequences_needed(lengths, capacity):
    """Best-fit decreasing, one piece at a time."""
    room, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, length)
        n += at == len(room)
        left = (room.pop(at) if at < len(room) else capacity) - length
        if left:
            bisect.insort(room, left)
    return n


def _check_packed(rows, capacity):
    held = defaultdict(list)
    for row in rows:
        held[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(held) == _sequences_needed([row["length"] for row in rows], capacity)


@pytest.mark.parametrize("capacity", [7, 64, 2048])
def test_packing_equals_best_fit_decreasing(spark, capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(700)] + [rng.randint(1, capacity)] * 300
    # Columns named like the ones used inside, and rows that are equal in every column.
    frame = spark.createDataFrame([(n, n % 3, "x") for n in lengths], "length long, bucket int, row string")
    packed = packing.pack_pieces(frame, capacity)
    assert packed.columns == ["length", "bucket", "row", "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    _check_packed(rows, capacity)


@pytest.fixture()
def letter_vocabulary(tmp_path):
    """A tokenizer with one token for each letter a to f, made up for the test."""
    tokenizer = Tokenizer(models.BPE(vocab={c: i + 1 for i, c in enumerate("abcdef.")}, merges=[]))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "letters.json"))
    return str(tmp_path / "letters.json")


def test_sequences_hold_every_document_whole(documents, letter_vocabulary):
    texts = {1: "abc def", 2: None, 3: "", 4: "a" * 45, 5: "f.f. \n a", 6: "ABC", 7: "b" * 19, 8: "b" * 20, 9: "ab " * 30_000}
    packed = packing.pack_pieces(packing.tokenized_pieces(documents(list(texts.items())), letter_vocabulary, capacity=20), 20)
    rows = packed.collect()
    _check_packed(rows, 20)
    sequences = {row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in packing.training_sequences(packed).collect()}
    read = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        assert row["start"] == len(read[row["doc_id"]])
        read[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]].tolist()
    assert read == {i: ["_abcdef.".index(c) for c in (text or "").lower() if not c.isspace()] + [0] for i, text in texts.items()}
    assert packing.pack_pieces(packing.tokenized_pieces(documents([]), letter_vocabulary)).collect() == []


def _codes(rows, entries, rounds=4):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = np.array([[math.floor(1024 * x) for x in r[1]] for r in kept]).reshape(len(kept), 4, -1)
    books = vectors[:entries].swapaxes(0, 1).copy()

    def assign():
        squares = ((vectors[:, :, None] - books[None]) ** 2).sum(-1)
        return squares.argmin(2), squares.min(2).sum(1)

    for _ in range(rounds):
        code, _ = assign()
        for part in range(4):
            for entry in set(code[:, part]):
                members = vectors[code[:, part] == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    code, error = assign()
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(kept, code, error)}, books


def test_vector_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.2 * rng.normal(size=16)).tolist(), i % 3 or None) for i in range(900)]
    rows += [(1000 + i, rows[5][1], 1) for i in range(300)]  # one very common vector
    rows += [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 16, 1), (-4, [None] * 16, 1), (-5, [float("-inf")] * 16, 1)]
    rows += [(2000, [5000.0] * 16, None)]  # needs more than the exact range of doubles
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS code", "2 AS n")
    found = vector_codes.compress_vectors(frame, entries=100)
    expected, books = _codes(rows, 100)
    codes = found.codes.collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes} == expected
    assert (found.codebooks == books).all()
    by_label = Counter()
    for r in codes:
        by_label[r["label"]] += r["error"]
    summed = vector_codes.label_errors(found.codes).collect()
    assert len(summed) == len(codes) and all(r["label_error"] == by_label[r["label"]] for r in summed)


def test_vector_codes_of_no_usable_vector(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    found = vector_codes.compress_vectors(frame)
    assert vector_codes.label_errors(found.codes).collect() == []


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(8)
    vectors = np.round(1000 * rng.normal(size=(500, 4))).astype(np.int64)
    history = vectors[None, :192].copy()
    code, bounds, stamps = np.zeros(500, np.uint8), np.full((500, 3), -np.inf, np.float32), np.zeros((500, 3), np.uint8)
    for now in range(6):
        least = vector_codes.nearest_entries(vectors, history, code, bounds, stamps)
        squares = ((vectors[:, None] - history[-1]) ** 2).sum(-1)
        assert (code == squares.argmin(1)).all() and (least == squares.min(1)).all()
        if now:
            assert (stamps < now).any()  # some groups were not compared again
        history = np.concatenate([history, history[-1:] + rng.integers(-20, 21, size=(1, 192, 4))])
