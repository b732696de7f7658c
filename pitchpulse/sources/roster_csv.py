"""Hand-made roster CSV files: one per league, with messy headers.

Files are header CSVs with standard double-quote quoting: comma-separated for
``bundesliga`` and semicolon-separated for ``champions_league``. Header names
are repaired (byte-order mark removed, padding stripped, lower-cased) and the
aliases ``team``/``teamname`` and ``player``/``playername`` are accepted. Empty
fields and the usual spreadsheet missing-value tokens are NULL.

Line numbers are assigned without funnelling a file through one task: rows
are numbered within each file split, split sizes are summed into offsets (one
row per split), and the offsets are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchpulse.functions.keys import match_key

SEPARATORS = {"bundesliga": ",", "champions_league": ";"}

# Field values read as missing, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

ALIASES = {"team_name": ("team", "teamname"), "player_name": ("player", "playername")}

INGEST_COLUMNS = ["league", "row_order", "team_name", "player_name", "team_key", "player_key"]


class RosterFileError(ValueError):
    """A roster file is for an unknown league or lacks a required column."""


def separator_for(league: str) -> str:
    try:
        return SEPARATORS[league]
    except KeyError:
        raise RosterFileError(f"unknown league key {league!r}; expected one of {sorted(SEPARATORS)}") from None


def clean_header(name: str) -> str:
    return name.replace("﻿", "").strip().lower()


def resolve_columns(columns: list[str], league: str) -> dict[str, str]:
    """Map repaired header names to team_name/player_name, or raise naming the league."""
    cleaned = [clean_header(c) for c in columns]
    found: dict[str, str] = {}
    for target, aliases in ALIASES.items():
        if target in cleaned:
            found[target] = columns[cleaned.index(target)]
            continue
        hits = [a for a in aliases if a in cleaned]
        if len(hits) > 1:
            raise RosterFileError(f"{league}: ambiguous roster columns {hits} for {target}")
        if hits:
            found[target] = columns[cleaned.index(hits[0])]
    missing = [t for t in ALIASES if t not in found]
    if missing:
        raise RosterFileError(f"{league}: roster file lacks {', '.join(missing)} (header {cleaned})")
    return found


def _missing_to_null(c: F.Column) -> F.Column:
    return F.when((c == F.lit("")) | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``row_order``: the 1-based position of each data line across the files read."""
    pos = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    in_split = Window.partitionBy("_file", "_block").orderBy("_seq")
    pos = pos.withColumn("_n", F.row_number().over(in_split))
    splits = pos.groupBy("_file", "_block").agg(F.max("_n").alias("_size"))
    # One row per file split: a small relation even for large files.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = pos.join(F.broadcast(offsets), ["_file", "_block"])
    return out.withColumn("row_order", (F.col("_offset") + F.col("_n")).cast("bigint")).drop(
        "_file", "_block", "_seq", "_n", "_offset"
    )


def read_roster_csv(spark: SparkSession, path: str, league: str) -> DataFrame:
    """Read one league's roster file(s) into cleaned rows with match keys.

    Raises :class:`RosterFileError` for unknown leagues or missing columns.
    """
    sep = separator_for(league)
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cols = resolve_columns(raw.columns, league)
    numbered = number_lines(raw)
    rows = numbered.select(
        F.lit(league).alias("league"),
        "row_order",
        _missing_to_null(F.col(f"`{cols['team_name']}`")).alias("team_name"),
        _missing_to_null(F.col(f"`{cols['player_name']}`")).alias("player_name"),
    ).where(F.col("team_name").isNotNull() & F.col("player_name").isNotNull())
    return rows.select(
        *INGEST_COLUMNS[:4], match_key("team_name").alias("team_key"), match_key("player_name").alias("player_key")
    )


def read_rosters(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read several leagues' files (league key -> path) into one frame."""
    frames = [read_roster_csv(spark, p, lg) for lg, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
