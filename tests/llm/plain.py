"""Plain Python versions of the corpus operators, written for clarity only, and rows with odd values."""

import hashlib
import re
import zlib

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").translate(UPPER_TO_LOWER)


def base_text(k):
    return " ".join(f"word{(k * 37 + j * j) % 97}x{j}" for j in range(60))


def odd_documents():
    """(doc_id, text, lang, source): nulls, blanks, repeats, ties, long texts and near copies."""
    texts = [None, "", " \t\n", "one", "two words", "Two  WORDS", base_text(1), base_text(1), base_text(1).upper(), base_text(1) + " tail", "É é K ſ\x1c x", "a " * 5000, "x" * 20000]
    texts += [base_text(k) for k in range(2, 6)] + ["shared line\nown line %d\n\n SHARED line " % k for k in range(12)]
    texts += [base_text(9).replace("x7 ", f"y{k} ") for k in range(6)]
    return [(3 * k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else "s1") for k, t in enumerate(texts)]


def shingles(text, n):
    words = WORDS.findall(lower(text))
    m = min(n, len(words))
    return {tuple(words[k : k + m]) for k in range(len(words) - m + 1)} if words else set()


def classes(rows, n, percent):
    """doc_id -> (set size, smallest doc_id reachable)."""
    sets = {i: shingles(t, n) for i, t in rows}
    smallest = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            if (smallest[a], smallest[b]) != (low, low):
                smallest[a] = smallest[b] = low
                changed = True
    return {i: (len(sets[i]), smallest[i]) for i in ids}


def contamination(rows, items, length=10):
    """doc_id -> (words, hit words, item ids)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall(lower(text))
        n = min(length, len(w))
        for k in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[k : k + n]), set()).add(str(item))
    out = {}
    for i, text in rows:
        w, hit, found = word.findall(lower(text)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        out[i] = len(w), len(hit), sorted(found)
    return out


def measures(text):
    """words, word characters, symbols, repeated lines, words in repeated runs of 8."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    runs = {}
    for k in range(len(words) - 7):
        runs.setdefault(tuple(words[k : k + 8]), []).append(k)
    repeated = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def drop_lines(rows, min_docs):
    """doc_id -> (lines, dropped lines, remaining text)."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            seen[k] = seen.get(k, 0) + 1
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < min_docs]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def secrets(text):
    """(kind, start, end) of the three patterns, one match at a time."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def crc(text):
    return zlib.crc32((text or "").encode())
