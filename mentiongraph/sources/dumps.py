"""Post dumps: line tables, strict record decoding and the reject report.

A dump line table has one row per line: ``path, line_no, value``. Files live
directly under ``comments/`` or ``submissions/``; the folder decides the kind.

Decoding is strict and runs inside the JVM. ``json_object_keys`` lists the
top-level keys (repeats kept; null when the text is not a well-formed object)
and ``from_json`` binds the four wanted fields as VARIANT values, which keep
the exact JSON token type, so a quoted or fractional timestamp, a numeric
author or a JSON null is told apart from a valid value. Other keys are
ignored. A bad record is rejected on its own; the rest of its file is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMENTS = "comments/"
SUBMISSIONS = "submissions/"

_COMMENT_FIELDS = ("created_utc", "subreddit", "author", "body")
_SUBMISSION_FIELDS = ("created_utc", "subreddit", "author", "selftext")
_RECORD_SCHEMA = (
    "created_utc VARIANT, subreddit VARIANT, author VARIANT, body VARIANT, "
    "selftext VARIANT"
)
# An object with one closing brace, and white space as JSON has it.
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^}]*\}[ \t\r\n]*\z"


def read_post_dumps(lines: DataFrame) -> DataFrame:
    """Lines directly under ``comments/`` or ``submissions/`` with their kind.

    Any file there counts, whatever its extension; blank lines stay.
    """
    path = F.col("path")
    kind = (
        F.when(path.startswith(SUBMISSIONS), F.lit(True))
        .when(path.startswith(COMMENTS), F.lit(False))
        .alias("is_submission")
    )
    direct = F.size(F.split(path, "/")) == 2
    return lines.where(
        (path.startswith(SUBMISSIONS) | path.startswith(COMMENTS)) & direct
    ).select("path", "line_no", kind, "value")


def _count_key(keys: Column, name: str) -> Column:
    return F.size(F.filter(keys, lambda k: k == F.lit(name)))


def decode_records(lines: DataFrame) -> DataFrame:
    """Attach ``reason`` (null when valid) and the decoded fields.

    Input: ``read_post_dumps`` rows. Output adds ``created_utc, subreddit,
    author, text, blank, valid, reason``; ``text`` is ``body`` for comments and
    ``selftext`` for submissions.
    """
    # The JSON functions ignore what follows the first value. Nothing follows an
    # object whose only closing brace ends the line, which is cheap to see. Any other
    # line must count as one value both inside an array and inside an object.
    single = F.col("value").rlike(_FLAT_OBJECT) | (
        (F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"r":'), "value", F.lit("}")))) == 1)
    )
    keys = F.when(single, F.json_object_keys("value"))
    rec = F.from_json("value", _RECORD_SCHEMA, {"allowSingleQuotes": "false"})
    # Parse once per line. The parsed values come out of a one-row
    # ``inline`` (a generator), so filters on validity cannot be pushed below
    # it and inline the JSON parsing into every condition that reads it.
    staged = lines.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    keys.alias("_keys"),
                    rec.alias("_rec"),
                    F.col("value").rlike(r"^\s*$").alias("blank"),
                )
            )
        ),
    )
    sub = F.col("is_submission")
    k = F.col("_keys")
    r = F.col("_rec")

    def typ(field: str) -> Column:
        return F.schema_of_variant(r[field])

    ts_int = F.try_variant_get(r["created_utc"], "$", "int")
    text_field = F.when(sub, r["selftext"]).otherwise(r["body"])
    text_name = F.when(sub, F.lit("selftext")).otherwise(F.lit("body"))
    text_count = F.when(sub, _count_key(k, "selftext")).otherwise(_count_key(k, "body"))
    # Few lines repeat any key, and only those need a count for each.
    repeated = (F.size(F.array_distinct(k)) < F.size(k)) & (
        (_count_key(k, "created_utc") > 1)
        | (_count_key(k, "subreddit") > 1)
        | (_count_key(k, "author") > 1)
        | (text_count > 1)
    )
    text_type = F.schema_of_variant(text_field)
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(k.isNull(), F.lit("not a single well-formed JSON object"))
        .when(repeated, F.lit("repeated required key"))
        .when(r["created_utc"].isNull(), F.lit("created_utc missing"))
        .when(typ("created_utc") != "BIGINT", F.concat(F.lit("created_utc is "), typ("created_utc")))
        .when(ts_int.isNull(), F.lit("created_utc out of 32-bit range"))
        .when(r["subreddit"].isNull(), F.lit("subreddit missing"))
        .when(typ("subreddit") != "STRING", F.concat(F.lit("subreddit is "), typ("subreddit")))
        .when(r["author"].isNull(), F.lit("author missing"))
        .when(typ("author") != "STRING", F.concat(F.lit("author is "), typ("author")))
        .when(~sub & text_field.isNull(), F.lit("body missing"))
        .when(
            text_field.isNotNull() & (sub & ~text_type.isin("STRING", "VOID") | ~sub & (text_type != "STRING")),
            F.concat(text_name, F.lit(" is "), text_type),
        )
    )
    text_ok = F.when(sub, text_field.isNull() | text_type.isin("STRING", "VOID")).otherwise(
        text_field.isNotNull() & (text_type == "STRING")
    )
    # The same rules as ``reason`` as one predicate, so jobs that keep only
    # valid records never evaluate the message chain.
    valid = F.coalesce(
        ~F.col("blank")
        & k.isNotNull()
        & ~repeated
        & (typ("created_utc") == "BIGINT")
        & ts_int.isNotNull()
        & (typ("subreddit") == "STRING")
        & (typ("author") == "STRING")
        & text_ok,
        F.lit(False),
    )
    return staged.select(
        "path",
        "line_no",
        "is_submission",
        "value",
        "blank",
        valid.alias("valid"),
        reason.alias("reason"),
        ts_int.alias("created_utc"),
        F.variant_get(r["subreddit"], "$", "string").alias("subreddit"),
        F.variant_get(r["author"], "$", "string").alias("author"),
        F.try_variant_get(text_field, "$", "string").alias("text"),
    )


def _valid(lines: DataFrame, is_submission: bool) -> DataFrame:
    return decode_records(
        read_post_dumps(lines).where(F.col("is_submission") == F.lit(is_submission))
    ).where(F.col("valid"))


def parse_comments(lines: DataFrame) -> DataFrame:
    """Valid comment lines: ``path, line_no, created_utc, subreddit, author, body``."""
    return _valid(lines, False).select(
        "path", "line_no", "created_utc", "subreddit", "author", F.col("text").alias("body")
    )


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Valid submission lines; ``selftext`` is null when absent or null."""
    return _valid(lines, True).select(
        "path",
        "line_no",
        "created_utc",
        "subreddit",
        "author",
        F.col("text").alias("selftext"),
    )


def rejected_records(lines: DataFrame) -> DataFrame:
    """Every non-blank line that does not decode: ``path, line_no, value, reason``."""
    return (
        decode_records(read_post_dumps(lines))
        .where(~F.col("blank") & ~F.col("valid"))
        .select("path", "line_no", "value", "reason")
    )


def normalize_posts(lines: DataFrame) -> DataFrame:
    """Valid comments and submissions in one shape, as a bag union.

    ``path, line_no, is_submission, author, created_utc, subreddit, text``.
    Both kinds are decoded by one pass over the lines, so this is the union
    without a second scan.
    """
    return (
        decode_records(read_post_dumps(lines))
        .where(F.col("valid"))
        .select(
            "path",
            "line_no",
            "is_submission",
            "author",
            "created_utc",
            "subreddit",
            "text",
        )
    )
