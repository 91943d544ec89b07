"""Plain-Python versions of the post decoding and mention rules, used to
check the Spark jobs on small inputs."""

from __future__ import annotations

import json

import regex

# Word characters for the boundaries: letters, digits, marks, connector
# punctuation (which includes the underscore).
_W = r"[\p{Alphabetic}\p{Nd}\p{M}\p{Pc}]"
_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
POST_MENTION = regex.compile(f"{_BOUNDARY}[ru]/[-0-9A-Za-z_]{{1,20}}{_BOUNDARY}")
REQUIRED = ("created_utc", "subreddit", "author")


class _Object(list):
    """A JSON object kept as its key/value pairs, repeats included."""


def _pairs(pairs):
    return _Object(pairs)


def decode(path: str, value: str):
    """``None`` for a blank line, else ``(record, reason)``."""
    if value.strip() == "":
        return None
    is_submission = path.startswith("submissions/")
    text_key = "selftext" if is_submission else "body"
    try:
        pairs = json.loads(value, object_pairs_hook=_pairs, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None, "not json"
    if not isinstance(pairs, _Object):
        return None, "not an object"
    keys = [k for k, _ in pairs]
    for k in (*REQUIRED, text_key):
        if keys.count(k) > 1:
            return None, "repeated"
    rec = dict(pairs)
    ts = rec.get("created_utc")
    if type(ts) is not int or not (-(2**31) <= ts < 2**31):
        return None, "created_utc"
    for k in ("subreddit", "author"):
        if type(rec.get(k)) is not str:
            return None, k
    text = rec.get(text_key)
    if is_submission:
        if text is not None and type(text) is not str:
            return None, text_key
    elif type(text) is not str:
        return None, text_key
    return (is_submission, rec["author"], ts, rec["subreddit"], text), None


def _reject(token):
    raise ValueError(token)


def qualify(subreddit: str) -> str:
    return "u/" + subreddit[2:] if subreddit.startswith("u_") else "r/" + subreddit


def mentions(lines):
    """``(is_submission, author, created_utc, subreddit_from, subreddit_to)``."""
    out = []
    for path, _, value in lines:
        if not (path.startswith("comments/") or path.startswith("submissions/")) or path.count("/") != 1:
            continue
        got = decode(path, value)
        if got is None or got[1] is not None:
            continue
        is_sub, author, ts, subreddit, text = got[0]
        for m in POST_MENTION.findall(text or ""):
            out.append((is_sub, author, ts, qualify(subreddit), m))
    return out
