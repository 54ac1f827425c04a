"""Plain Python versions of the operators, for small inputs."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=5):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def groups(documents, pct=80):
    sets = [shingles(text) for _, text in documents]
    group = list(range(len(documents)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= pct * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(lambda: float("inf"))
    for (doc_id, _), g in zip(documents, group):
        lowest[g] = min(lowest[g], doc_id)
    return sorted((doc_id, len(x), lowest[g]) for (doc_id, _), x, g in zip(documents, sets, group))


def without_repeats(documents, window=35):
    words = {doc_id: WORD.findall(text or "") for doc_id, text in documents}
    counts = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    left = []
    for doc_id, w in words.items():
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for k in range(window)}
        left.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(left)


def _one_word_apart(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > 1 or len(x) < 5:
        return False
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) <= 1
    return any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


def without_repeated_lines(documents):
    first = {}
    for doc_id, text in sorted(documents, key=lambda d: d[0]):
        for i, line in enumerate((text or "").split("\n")):
            if WORD.search(line):
                first.setdefault(line, (doc_id, i))
    words = {line: WORD.findall(line) for line in first}
    gone = {x for x in first for y in first if first[y] < first[x] and _one_word_apart(words[x], words[y])}
    return {
        doc_id: None
        if text is None
        else "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if not WORD.search(line) or (first[line] == (doc_id, i) and line not in gone)
        )
        for doc_id, text in documents
    }


def repeated_words(words, window=3):
    seen = Counter(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    return len({i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)})
