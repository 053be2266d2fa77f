"""Plain Python versions of the text operators, written for clarity, that the tests compare results with."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict

import xxhash

from contango.llm import license_scan

WHITE = " \t\n\x0b\f\r"
NO_ID = (1 << 63) - 1
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, n=4):
    w = words((text or "").translate(LOWER))
    if not w:
        return 0
    shingles = [" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fps, radius=4):
    """Smallest reachable id of each (id, fingerprint), by comparing all pairs."""
    root = {i: i for i, _ in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(fps):
        for j, b in fps[:k]:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in fps}


def line_dedup(docs):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(keep), sha("\n".join(keep))))
    return out


def bench_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def contamination(text, items, n=13):
    w = bench_words(text)
    hit, found = set(), set()
    for item, q in items:
        b = bench_words(q)
        for run in [b[i:i + n] for i in range(max(1, len(b) - n + 1))] if b else []:
            for at in range(len(w) - len(run) + 1):
                if w[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(item)
    return (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))),
            len(hit) > 0 and 20 * len(hit) >= len(w))


def quality(text):
    w = words(text)
    runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    count = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(w) < 10 or 100 * len(inside) > 20 * len(w))


def repeated_bytes(docs, n=50):
    """(id, bytes, removed, spans, digest) after removing strings of n bytes that start in a smaller id's text."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, t in texts:
        for p in range(len(t) - n + 1):
            first[t[p:p + n]] = min(i, first.get(t[p:p + n], i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - n + 1):
            if first[t[p:p + n]] < i:
                gone[p:p + n] = b"\x01" * n
        out.append((i, len(t), sum(gone), len(re.findall(rb"\x01+", gone)),
                    sha(bytes(b for b, g in zip(t, gone) if not g))))
    return out


def license_key(text):
    """A licence text or line as it is compared, by the same word lists but read line by line."""
    text = re.sub(license_scan.OWN_NOTICE, "", text.translate(LOWER))
    lines = []
    for line in text.split("\n"):
        if not re.match(license_scan.OWNER_LINE, line):
            lines.append("".join(c if unicodedata.category(c)[0] in "LN" else " " for c in line))
    out = " " + " ".join(" ".join(lines).split()) + " "
    for a, b in license_scan.SPELLINGS:
        out = out.replace(a, b)
    out = re.sub(license_scan.NOTICE, " under ", out).strip(" ")
    return out or None
