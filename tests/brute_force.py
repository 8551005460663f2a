"""Brute-force, single-process implementations used by the tests.

They follow the documented semantics record by record in plain Python, so
that the Spark operators can be checked against an independent computation
on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

COMMIT_FIELDS = {"author", "localDateTime", "dateTime", "sha", "language", "message", "repository"}
ACCOUNT_FIELDS = {"account", "interval"}
TIME_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?Z?"
)
INTERVAL_RE = re.compile(r"([+-]?[0-9]+)([A-Za-z]{1,2})")
AS_OF = dt.datetime(2024, 1, 31)


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constants)


def strict_object(value, known):
    """Dict of field -> text (or None), or None when the value does not decode."""
    if value is None:
        return None
    s = value.lstrip(" \t\r\n")
    if not s.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None
    out = {}
    for name, v in obj[1]:
        if name not in known:
            return None
        if isinstance(v, tuple) or isinstance(v, list):
            return None
        if isinstance(v, bool):
            v = "true" if v else "false"
        elif isinstance(v, (int, float)):
            v = str(v)
        out[name] = v
    return out


def parse_time(text):
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None


def decode_commit(value):
    obj = strict_object(value, COMMIT_FIELDS)
    if obj is None:
        return None
    t = obj.get("localDateTime")
    if t is None:
        t = obj.get("dateTime")
    ts = None
    if t is not None:
        ts = parse_time(t)
        if ts is None:
            return None
    return {
        "author": obj.get("author"), "local_date_time": ts, "sha": obj.get("sha"),
        "language": obj.get("language"), "message": obj.get("message"), "repository": obj.get("repository"),
    }


def decode_account(value):
    obj = strict_object(value, ACCOUNT_FIELDS)
    if obj is None:
        return None
    return {"account": obj.get("account"), "interval": obj.get("interval")}


def interval_cutoff(interval, as_of=AS_OF):
    """(cutoff, reason)."""
    if interval is None:
        return None, "malformed"
    m = INTERVAL_RE.fullmatch(interval)
    if not m or not m.group(1).lstrip("+-").isascii():
        return None, "malformed"
    n = int(m.group(1))
    if not -(2**31) <= n < 2**31:
        return None, "out_of_range"
    unit = {"h": 1, "d": 24, "w": 168}.get(m.group(2).lower())
    if unit is None:
        return None, "unsupported_unit"
    try:
        cutoff = as_of.replace(microsecond=0) - dt.timedelta(hours=n * unit)
    except OverflowError:
        return None, "out_of_range"
    return cutoff, None


# ------------------------------------------------------------- commit log


def ordered(rows):
    return sorted(rows, key=lambda r: r[0])


def dedup_by_key(rows):
    first = {}
    for seq, key, value in ordered(rows):
        if key is None or value is None or key in first:
            continue
        first[key] = (seq, key, value)
    return list(first.values())


def total_commits(rows):
    return len({k for _, k, v in rows if k is not None and v is not None})


def total_committers(rows):
    out = set()
    for _, _, v in rows:
        c = decode_commit(v)
        if c and c["author"] is not None:
            out.add(c["author"])
    return len(out)


def commits_per_language(rows):
    seen, counts = set(), Counter()
    for _, k, v in ordered(rows):
        if k is None or k in seen:
            continue
        c = decode_commit(v)
        if c is None or c["language"] is None:
            continue
        seen.add(k)
        counts[c["language"]] += 1
    return dict(counts)


def commits_per_author(rows):
    counts = Counter()
    for _, _, v in dedup_by_key(rows):
        c = decode_commit(v)
        if c and c["author"] is not None:
            counts[c["author"]] += 1
    return dict(counts)


def rank_key(item):
    author, n = item
    return (-n, author.encode("utf-8"))


def top_committers(per_author, k=5):
    ranked = sorted(per_author.items(), key=rank_key)[:k]
    return [(i + 1, a, n) for i, (a, n) in enumerate(ranked)]


def leaderboard(per_author, k=5):
    top = top_committers(per_author, k)
    if not top:
        return None
    return "top5_committers: " + ", ".join(f"{a} ({n})" for _, a, n in top)


def metrics_report(rows):
    out = set()
    t = total_commits(rows)
    if t:
        out.add(("github-metrics-total-commits", "total-commits-number", f"total_commits: {t}"))
    c = total_committers(rows)
    if c:
        out.add(("github-metrics-total-committers", "total_committers", f"total_committers: {c}"))
    for lang, n in commits_per_language(rows).items():
        out.add(("github-metrics-languages", lang, f"{lang}: {n}"))
    line = leaderboard(commits_per_author(rows))
    if line:
        out.add(("github-metrics-top-committers", "top5-committers", line))
    return out


def running_updates(rows, k=5):
    """Every per-record update of the four metrics: (seq, metric, key, value)."""
    out = []
    keys_commits, authors, keys_lang, keys_author = set(), set(), set(), set()
    lang_counts, author_counts = Counter(), Counter()
    for seq, key, value in ordered(rows):
        c = decode_commit(value) if value is not None else None
        if key is not None and value is not None and key not in keys_commits:
            keys_commits.add(key)
            out.append((seq, "github-metrics-total-commits", "total-commits-number", f"total_commits: {len(keys_commits)}"))
        if c and c["author"] is not None and c["author"] not in authors:
            authors.add(c["author"])
            out.append((seq, "github-metrics-total-committers", "total_committers", f"total_committers: {len(authors)}"))
        if key is not None and c and c["language"] is not None and key not in keys_lang:
            keys_lang.add(key)
            lang_counts[c["language"]] += 1
            lang = c["language"]
            out.append((seq, "github-metrics-languages", lang, f"{lang}: {lang_counts[lang]}"))
        if key is not None and value is not None and key not in keys_author:
            keys_author.add(key)
            if c and c["author"] is not None:
                author_counts[c["author"]] += 1
                out.append((seq, "github-metrics-top-committers", "top5-committers", leaderboard(author_counts, k)))
    return out


# ------------------------------------------------------------ requests


def account_cutoffs(lines, as_of=AS_OF):
    out = []
    for seq, value in lines:
        a = decode_account(value)
        if a is None:
            continue
        cutoff, reason = interval_cutoff(a["interval"], as_of)
        if reason is None:
            out.append((seq, a["account"], a["interval"], cutoff))
    return out


def request_reasons(lines, as_of=AS_OF):
    out = {}
    for seq, value in lines:
        a = decode_account(value)
        if a is None:
            out[seq] = "undecodable"
        else:
            out[seq] = interval_cutoff(a["interval"], as_of)[1] or "ok"
    return out


def recent_commits(lines, history, as_of=AS_OF):
    """Rows (seq, account, cutoff, sha, author, commit_time, language, message, repository)."""
    by_login = defaultdict(list)
    for h in history:
        if h["author_login"] is not None:
            by_login[h["author_login"].lower()].append(h)
    out = []
    for seq, account, _, cutoff in account_cutoffs(lines, as_of):
        if account is None:
            continue
        for h in by_login.get(account.lower(), []):
            if h["author_date"] > cutoff:
                out.append((seq, account, cutoff, h["sha"], h["author_login"], h["commit_date"],
                            h["repo_language"], h["message"], h["repo_name"]))
    return out
