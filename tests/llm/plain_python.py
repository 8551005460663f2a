"""The operators' exact results restated as loops over single texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

UPPER = {i: i + 32 for i in range(65, 91)}
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None) -> str:
    words = SPACED.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def groups(fingerprints: dict[int, str], max_bits: int) -> dict[int, int]:
    """The smallest id that each one reaches over steps of few differing bits."""
    left, found = sorted(fingerprints), {}
    while left:
        first = left.pop(0)
        todo = [first]
        while todo:
            at = todo.pop()
            found[at] = first
            near = [i for i in left if (int(fingerprints[i], 16) ^ int(fingerprints[at], 16)).bit_count() <= max_bits]
            left = [i for i in left if i not in near]
            todo += near
    return found


def url_verdict(url: str | None) -> tuple[str, str, str | None, str | None]:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate(UPPER)
    best, verdict = None, None
    for rule_host, rule_path, outcome in [
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
    ]:
        fits = (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)
        if fits and len(rule_host + rule_path) > len(best or ""):
            best, verdict = rule_host + rule_path, outcome
    return host, path, best, verdict


def overlap(text: str | None, items: list[tuple[int, str | None]], width: int = 10) -> tuple[int, int, int, str]:
    words = ALNUM.findall((text or "").translate(UPPER))
    hit, found = set(), set()
    for item, passage in items:
        own = ALNUM.findall((passage or "").translate(UPPER))
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i : i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found)))


def base_secrets(text: str | None) -> tuple[int, int, int, str]:
    patterns = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
    ]
    spans = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(patterns) for m in p.finditer(text or "") if len(m[g]) >= least]
    kinds = Counter(k for _, k, _ in spans)
    return *(kinds[k] for k in range(3)), sha(",".join(f"{patterns[k][0]}:{s}:{e}" for s, k, e in sorted(spans)))


def base_licenses(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    words = ALNUM.findall((text or "").translate(UPPER))
    found = []
    for phrase, label in [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]:
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in found}))


def statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    again = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def conversation(rows: list[tuple[str | None, str | None]]) -> tuple[int, str, int, str]:
    loss = "".join(text or "" for role, text in rows if role == "assistant")
    return len(rows), sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in rows)), len(loss), sha(loss)


def token_groups(text: str | None, byte_level, pieces) -> list[tuple[list[int], list[int]]]:
    """The ids of both tokenizers between the bytes at which both have a token's end."""
    if not text:
        return []
    sides = [(byte_level.ids([" " + text])[0], byte_level.pieces), (pieces.ids([text])[0], pieces.pieces)]
    if any(b"".join(p[i] for i in ids) != (" " + text).encode() for ids, p in sides):
        return []
    ends = [[sum(len(p[i]) for i in ids[: n + 1]) for n in range(len(ids))] for ids, p in sides]
    shared = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, e in zip(ids, own, strict=True) if low < e <= high] for (ids, _), own in zip(sides, ends, strict=True)) for low, high in zip(shared, shared[1:], strict=False)]
