"""Plain-Python versions of the corpus operators, for small tables."""

import hashlib
import re
from collections import defaultdict

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_hits(docs, items, size=10):
    """doc index -> (number of words, hit words, sorted item ids)."""
    def words(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    lengths = {len(k) for k in windows}
    out = []
    for _, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        out.append((len(w), len(hit), sorted(found)))
    return out


def text_measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = split_words(text)
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    where = defaultdict(list)
    for i in range(len(words) - 7):
        where[tuple(words[i:i + 8])].append(i)
    repeated = {k for at in where.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def repeated_words(docs, size=20):
    """Per document (in order of id): number of words, removed ones, and the kept words."""
    seen, out = set(), []
    for _, text in sorted(docs, key=lambda d: d[0]):
        w, gone = split_words(text), set()
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            if key in seen:
                gone.update(range(i, i + size))
            seen.add(key)
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def simhash(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = split_words(low)
    shingles = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=4):
    """Smallest id that each (id, fingerprint) reaches over fingerprints at most ``bits`` apart."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if label[a] < label[b] and (x ^ y).bit_count() <= bits:
                    label[b], changed = label[a], True
    return label
