"""Plain-Python versions of corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_earlier_windows(docs, length):
    """doc_id -> (words, removed, kept text): windows that a smaller doc_id holds are removed."""
    first = {}
    words = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        w = words[i]
        for a in range(len(w) - length + 1):
            first.setdefault(tuple(w[a : a + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - length + 1):
            if first[tuple(w[a : a + length])] < i:
                gone.update(range(a, a + length))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def without_repeated_bytes(docs, length):
    """doc_id -> (bytes, removed, spans, kept bytes): strings found anywhere else are removed."""
    texts = {i: (t or "").encode() for i, t in docs}
    seen = Counter(b[a : a + length] for b in texts.values() for a in range(len(b) - length + 1))
    out = {}
    for i, b in texts.items():
        gone = bytearray(len(b))
        for a in range(len(b) - length + 1):
            if seen[b[a : a + length]] > 1:
                gone[a : a + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), kept)
    return out


def near_duplicate_components(docs, size=5, least=0.75):
    """doc_id -> (shingles, smallest doc_id reachable over links of at least that similarity)."""
    sets = {}
    for i, t in docs:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[a : a + size]) for a in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    up = {i: i for i in sets}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    by = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            by[x].append(i)
    both = Counter((a, b) for ids in by.values() for a in ids for b in ids if a < b)
    for (a, b), n in both.items():
        if 100 * n >= 100 * least * (len(sets[a]) + len(sets[b]) - n):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def benchmark_words(docs, items, length):
    """doc_id -> (words, hit words, sorted ids of the items whose windows occur)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(t):
        return word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))

    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        n = min(length, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a : a + n])].add(i)
    sizes = {len(w) for w in windows}
    out = {}
    for i, t in docs:
        w, hit, names = split(t), set(), set()
        for n in sizes:
            for a in range(len(w) - n + 1):
                if found := windows.get(tuple(w[a : a + n])):
                    hit.update(range(a, a + n))
                    names |= found
        out[i] = (len(w), len(hit), sorted(str(x) for x in names if x is not None))
    return out
