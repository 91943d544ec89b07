"""Seed list: validate every line, keep the large communities.

Loading is all or nothing. A blank line, a wrong field count, a non-integer
size or a kept name that occurs twice fails the whole load before anything is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.schemas import COMMUNITIES

# Space, tab, CR and LF at either end of a line.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_INTEGER = r"^[+-]?[0-9]+$"


class SeedListError(ValueError):
    """Raised when the seed list holds a bad line or a repeated kept name."""


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` → ``(line_no, name, size, ok)``.

    ``ok`` is false for a line that must fail the load. ``size`` is a decimal
    so that any run of digits compares correctly with the threshold.
    """
    stripped = F.regexp_replace("line", _EDGE_SPACE, "")
    fields = F.split(stripped, "\t", -1)
    size_text = F.element_at(fields, 2)
    ok = (F.size(fields) == 2) & F.coalesce(size_text.rlike(_INTEGER), F.lit(False))
    return lines.select(
        "line_no",
        F.element_at(fields, 1).alias("name"),
        F.when(ok, size_text).alias("size_text"),
        ok.alias("ok"),
    ).select(
        "line_no",
        "name",
        # Up to 38 digits fit a decimal; longer runs are only ever compared
        # with the threshold, which their sign decides.
        F.coalesce(
            F.expr("try_cast(size_text AS DECIMAL(38,0))"),
            F.when(F.col("size_text").startswith("-"), F.lit(str(-(10**37))))
            .otherwise(F.lit(str(10**37)))
            .cast("decimal(38,0)"),
        ).alias("size"),
        "ok",
    )


def select_seeds(parsed: DataFrame, min_size: int = 100) -> DataFrame:
    """Kept seeds as a communities table with null attributes."""
    return parsed.where(F.col("size") >= min_size).select(
        F.col("name"),
        F.lit(None).cast("boolean").alias("nsfw"),
        F.lit(None).cast("int").alias("subscribers"),
        F.lit(None).cast("boolean").alias("disconnected"),
    )


def validate_seed_list(parsed: DataFrame, min_size: int = 100) -> None:
    """Raise :class:`SeedListError` when the load must fail.

    Two small aggregate jobs: a count of bad lines, and the first kept name
    that occurs twice (a grouped count, so no name set reaches the driver).
    """
    bad = parsed.where(~F.col("ok")).select("line_no").limit(1).collect()
    if bad:
        raise SeedListError(f"seed list line {bad[0]['line_no']} is not 'name<TAB>size'")
    dup = (
        parsed.where(F.col("size") >= min_size)
        .groupBy("name")
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise SeedListError(f"seed name {dup[0]['name']!r} is kept twice")


def load_seed_list(lines: DataFrame, min_size: int = 100) -> DataFrame:
    """Validate all lines and return the kept seeds.

    The caller writes the returned table; validation has already passed by
    then, so a bad list never produces a partial write.
    """
    parsed = parse_seed_lines(lines)
    validate_seed_list(parsed, min_size)
    return select_seeds(parsed, min_size).select(
        *[F.col(f.name).cast(f.dataType) for f in COMMUNITIES.fields]
    )
