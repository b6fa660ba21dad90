"""Plain single-machine versions of the corpus operations, straight from their definitions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

BLANK = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, linked) -> dict:
    """The least node reachable from each node."""
    label = {n: n for n in nodes}
    near = defaultdict(set)
    for a, b in linked:
        near[a].add(b), near[b].add(a)
    for n in sorted(nodes):
        todo = [n]
        while todo:
            for m in near[todo.pop()]:
                if label[m] > n:
                    label[m] = n
                    todo.append(m)
    return label


def repeated_lines(docs, min_length=40, min_docs=5):
    keys = {i: [line.strip(BLANK).translate(LOWER) for line in (t or "").split("\n")] for i, t in docs}
    holders = defaultdict(set)
    for i, ks in keys.items():
        for k in ks:
            if len(k) >= min_length:
                holders[k].add(i)
    out = {}
    for i, t in docs:
        stay = [line for line, k in zip((t or "").split("\n"), keys[i])
                if len(holders[k]) < min_docs or max(holders[k]) == i]
        out[i] = (len(keys[i]), len(keys[i]) - len(stay), sha("\n".join(stay)))
    return out


def fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(docs, radius=3):
    prints = {i: fingerprint(t) for i, t in docs}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), dtype=np.uint64)
    links = []
    for n, v in enumerate(values):
        links += [(ids[n], ids[m]) for m in np.flatnonzero(np.bitwise_count(values[:n] ^ v) <= radius)]
    label = components(ids.tolist(), links)
    return {i: (f"{prints[i]:016x}", int(label[i])) for i in prints}


def exact_copies(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[(t or "").translate(LOWER)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}


def _luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if n % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def format_spans(text):
    """``kind:start:end`` of all formats, by kind and place."""
    text, out = text or "", []
    digits = lambda s: re.sub("[^0-9]", "", s)
    for kind, pattern, good in (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)):
        out += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m[0])]
    return out


def phrase_places(text, phrases):
    """Number of words, and every place of every phrase with its label."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def similar_vectors(rows, threshold=0.95):
    """``rows``: id and vector. Number of links and component of each."""
    fine = [(i, np.array(v, dtype=float)) for i, v in rows if v is not None and len(v) and None not in v]
    fine = [(i, v / np.linalg.norm(v)) for i, v in fine if np.isfinite(v).all() and v.any()]
    links = [(a, b) for n, (a, v) in enumerate(fine) for b, w in fine[:n] if len(v) == len(w) and v @ w >= threshold]
    label, count = components([i for i, _ in rows], links), defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], label[i], label[i] == i) for i, _ in rows}


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def record(fields) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(digests, arity):
    """The root, and for each leaf the siblings to the left and right on each level."""
    paths, under = [[] for _ in digests], [[n] for n in range(len(digests))]
    while len(digests) > 1:
        starts = range(0, len(digests), arity)
        for a in starts:
            run = digests[a:a + arity]
            for k in range(len(run)):
                for n in under[a + k]:
                    paths[n].append(("".join(run[:k]), "".join(run[k + 1:])))
        digests, under = [sha("".join(digests[a:a + arity])) for a in starts], [sum(under[a:a + arity], []) for a in starts]
    return digests[0], paths


def manifest(rows, arity=8):
    """``rows``: id, group, leaf. For each: id, leaf, root of its group, root, path."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, _, leaf in groups[g]], arity) for g in names]
    root, above = _tree([top for top, _ in trees], arity)
    return [(i, leaf, top, root, path + up) for g, (top, paths), up in zip(names, trees, above)
            for (i, _, leaf), path in zip(groups[g], paths)]


def trie(conversations):
    """``conversations``: id to its (role, text) turns. One tuple per distinct opening."""
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)))) for n, m in members.items())
