"""Plain Python versions of the text operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import permutations

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(re.fullmatch("0*([0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])", p) for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])]


def quality(text):
    text, found = text or "", words(text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if words(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside), failed


def fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, reach=4):
    """Least key reachable from each key over links of at most ``reach`` differing bits."""
    by_code = {}
    for key, code in codes.items():
        by_code.setdefault(code, []).append(key)
    left, result = set(by_code), {}
    while left:
        group, todo = [], [left.pop()]
        while todo:
            code = todo.pop()
            group.append(code)
            near = {c for c in left if (c ^ code).bit_count() <= reach}
            left -= near
            todo += near
        keys = [k for code in group for k in by_code[code]]
        result |= dict.fromkeys(keys, min(keys))
    return result


def without_repeats(texts, width=35):
    found = {k: words(t) for k, t in texts.items()}
    counts = Counter(tuple(w[i:i + width]) for w in found.values() for i in range(len(w) - width + 1))
    result = {}
    for key, w in found.items():
        gone = {i + k for i in range(len(w) - width + 1) if counts[tuple(w[i:i + width])] > 1 for k in range(width)}
        result[key] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return result


def containment(text, item, width=5):
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    width = min(width, len(words(item)))
    shingles = lambda w: {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if width else set()
    wanted = shingles(words(item))
    return len(wanted & shingles(words(text))) / len(wanted) if wanted else 0.0


def without_earlier_strings(texts, length=100):
    """{key: text} -> {key: (bytes, bytes removed, gaps, digest of the rest)}; keys in order of age."""
    seen, result = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[key] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return result


def hard_negatives(rows, is_anchor, most=5):
    """[(id, vector, label)] -> {(anchor, positive, rank, negative, positive score, negative score)}"""
    fits = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(k, [math.floor(256 * x) for x in v], y) for k, v, y in rows if k is not None and y is not None and fits(v)]
    result = set()
    for a, u, own in rows:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(u, v)), k, y) for k, v, y in rows if k != a and len(v) == len(u))
            for p, positive, _ in [s for s in scored if s[2] == own][:most]:
                near = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p]
                result |= {(a, positive, rank, k, -p, -s) for rank, (s, k, _) in enumerate(near[:most], 1)}
    return result


def audited_filters(rows):
    """[(id, text, part, good, toxic)] -> {(part, order, step): counts}, by running all 120 orders."""
    tests = {
        "A": lambda k, t: len(words(t)) < 200, "B": lambda k, t: 100 * len(set(words(t))) < 50 * len(words(t)),
        "C": lambda k, t: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": lambda k, t: bool(re.search("[#$%&*|]", t)),
        "E": lambda k, t: any(t == (other or "") and i < k for i, other, *_ in rows),
    }
    fails = [(part or "", {n for n, test in tests.items() if test(k, t or "")}, good, toxic) for k, t, part, good, toxic in rows]
    result = {}
    for part in {f[0] for f in fails}:
        shares = Counter()
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = sum(name in f[1] for f in fails if f[0] == part)
                only = sum(f[1] == {name} for f in fails if f[0] == part)
                result[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, sum(f[2] for f in gone), sum(f[3] for f in gone)]
                shares[name] += len(gone)
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}
