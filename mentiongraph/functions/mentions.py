"""Mention grammars and name helpers as native Spark column expressions.

Two grammars exist because the two pipelines were written independently and
disagree on ordinary text:

* The wiki grammar needs one delimiter character on each side of a mention and
  consumes both, so a mention at the very start or end of a page is missed, as
  is one that shares its only separator with the previous match. Only the
  lower-case ``r/`` prefix counts and the captured name is lower-cased later.
* The post grammar uses zero-width Unicode word boundaries, keeps the ``r/`` or
  ``u/`` prefix, the case and every repeat.

All helpers return ``Column`` objects so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a community name may hold in a mention.
NAME_CHARS = "-0-9A-Za-z_"

# Wiki grammar: one consumed non-name character on each side, name in group 1.
WIKI_MENTION = f"[^{NAME_CHARS}]r/([{NAME_CHARS}]{{1,20}})[^{NAME_CHARS}]"

# Wiki grammar with zero-width boundaries: text edges count as boundaries and
# nothing is consumed, so adjacent mentions and mentions at the edges match.
WIKI_MENTION_LOOKAROUND = (
    f"(?<![{NAME_CHARS}])r/([{NAME_CHARS}]{{1,20}})(?![{NAME_CHARS}])"
)

# Post grammar: r/ or u/ mentions between Unicode word boundaries, whole match.
POST_MENTION = f"(?U)\\b[ru]/[{NAME_CHARS}]{{1,20}}\\b"

# After its two-character prefix, a dictionary name holds none of these.
INVALID_NAME_CHAR = f"[^{NAME_CHARS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wiki_targets(content: Column | str, lookaround: bool = False) -> Column:
    """Array of mentioned community names (raw case) in page content.

    Null content gives null, which ``explode`` turns into no rows.
    """
    pattern = WIKI_MENTION_LOOKAROUND if lookaround else WIKI_MENTION
    return F.regexp_extract_all(_col(content), F.lit(pattern), 1)


def post_mentions(text: Column | str) -> Column:
    """Array of ``r/x`` and ``u/x`` mentions in text order, repeats kept."""
    return F.regexp_extract_all(_col(text), F.lit(POST_MENTION), 0)


def qualify_name(subreddit: Column | str) -> Column:
    """Qualified source name: ``u_x`` becomes ``u/x``, anything else ``r/x``.

    The prefix test is case-sensitive and uses ``startswith`` rather than
    ``LIKE``, where ``_`` would be a wildcard.
    """
    s = _col(subreddit)
    return F.when(
        s.startswith("u_"), F.concat(F.lit("u/"), F.substring(s, 3, 1 << 30))
    ).otherwise(F.concat(F.lit("r/"), s))


def normalize_target(name: Column | str) -> Column:
    """Targets are compared lower-cased; sources keep their case."""
    return F.lower(_col(name))


def has_invalid_tail(name: Column | str) -> Column:
    """True when a character after the two-character prefix is outside the
    mention alphabet."""
    return F.substring(_col(name), 3, 1 << 30).rlike(INVALID_NAME_CHAR)


def fold_case(name: Column | str) -> Column:
    """``name`` with A to Z in lower case; other letters stay."""
    return F.translate(name, ascii_uppercase, ascii_lowercase)
