"""Plain Python versions of the operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, width):
    words = WORD.findall(lower(text))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def near_groups(rows, width, percent=80):
    """doc_id -> least linked doc_id, by comparing every pair."""
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    inverted = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            inverted[x].add(i)
    common = Counter((a, b) for ids in inverted.values() for a in ids for b in ids if a < b)
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((root(a), root(b)))
            group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def quality(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)


def base_secrets(text):
    """Spans of the base kinds as kind:start:end, in order of start and kind."""
    text, spans = text or "", []
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            spans.append((m.start(), 0, m.end(), "assign"))
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 16:
            spans.append((m.start(), 1, m.end(), "access"))
    for m in re.finditer(r"[0-9a-f]+", text):
        if len(m[0]) >= 32:
            spans.append((m.start(), 2, m.end(), "hex"))
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_bytes(rows, length=50):
    """doc_id -> (removed bytes, removed runs, kept bytes), judging every ``length``-byte string."""
    first, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def runs(pattern, text):
    return re.findall(pattern, lower(text))


def base_licences(text):
    """(words, places of the base phrases, labels) by looking at every word."""
    words = runs(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    places = [(k, x) for p, x in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
    return len(words), sorted(k for k, _ in places), sorted({x for _, x in places})


def best_matches(documents, items, top=10):
    """item id -> [(document id, score)], by scoring every document."""
    terms = {i: Counter(runs(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t)) for i, t in documents}
    terms = {i: c for i, c in terms.items() if c}
    n, length = len(terms), sum(sum(c.values()) for c in terms.values())
    holders = Counter(t for c in terms.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 100 - 90 + (90 * sum(c.values()) * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in set(runs(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
                if t in c
            )
            scores.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:top] if s]
    return out


def hard_negatives(rows, anchor, positives=5, negatives=3):
    """(anchor, positive, rank, negative, scores) by comparing every anchor with every row."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in rows:
        if not anchor(i):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p][:negatives]
            out |= {(i, j, k, r[1], -p, -r[0]) for k, r in enumerate(inside, 1)}
    return out


def source_targets(sizes, weights=(5, 2, 1), most=3):
    """source -> target words: shares by weight, with the excess over the limit shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while True:
        share = left / sum(weight[s] for s in open_) if open_ else 0
        full = {s for s in open_ if weight[s] * share > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full


def page_records(rows):
    """page -> (bytes, SHA-1, record type, page referred to)"""
    payloads = {page: (html or "").encode() for page, html in rows}
    last = {}
    for page, data in payloads.items():
        last[data] = max(page, last.get(data, page))
    revisit = lambda page, data: len(data) >= 1000 and last[data] != page
    return {
        page: (len(data), hashlib.sha1(data).hexdigest(), "revisit", last[data]) if revisit(page, data) else (len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for page, data in payloads.items()
    }
