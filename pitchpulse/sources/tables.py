"""Source relations with fixed schemas.

Each relation is read from ``{base}/{name}.parquet`` (or any Spark-readable
folder of Parquet files). The file schema is checked against the expected one
before any data is read, so a missing or retyped column fails fast instead of
turning into silent NULLs. Only a column projection is applied here: filters
written later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "entities": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("entity_type", T.StringType()),
            T.StructField("tags", T.StringType()),
            T.StructField("ingestion_active", T.BooleanType()),
            T.StructField("entity_sport", T.StringType()),
            T.StructField("geo_country", T.StringType()),
            T.StructField("geo_state", T.StringType()),
            T.StructField("geo_city", T.StringType()),
            T.StructField("tag", T.StringType()),
        ]
    ),
    "vw_tweets": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("tweet_date", _TS),
            T.StructField("retweet_count", T.LongType()),
            T.StructField("like_count", T.LongType()),
            T.StructField("reply_count", T.LongType()),
            T.StructField("author_id", T.LongType()),
            T.StructField("lang", T.StringType()),
            T.StructField("ingested_at", _TS),
        ]
    ),
    "tweet_about_entities": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("tweet_id", T.LongType()),
            T.StructField("entity_id", T.LongType()),
            T.StructField("linked_at", _TS),
        ]
    ),
    "twitter_sentiments": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("tweet_about_entity_id", T.LongType()),
            T.StructField("sentiment", T.StringType()),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("scored_at", _TS),
        ]
    ),
    "lineups": T.StructType(
        [
            T.StructField("league", T.StringType()),
            T.StructField("team_name", T.StringType()),
            T.StructField("player_name", T.StringType()),
            T.StructField("row_order", T.LongType()),
        ]
    ),
    "roster_deliveries": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("league", T.StringType()),
            T.StructField("delivered_at", _TS),
            T.StructField("team_name", T.StringType()),
            T.StructField("player_name", T.StringType()),
        ]
    ),
    "watchlist": T.StructType(
        [
            T.StructField("list_name", T.StringType()),
            T.StructField("entity_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("added_at", _TS),
        ]
    ),
    "run_steps": T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("run_ts", _TS),
            T.StructField("db_connected", T.BooleanType()),
            T.StructField("step_order", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("ok", T.BooleanType()),
            T.StructField("seconds", T.DoubleType()),
            T.StructField("rows", T.LongType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "leagues": T.StructType(
        [
            T.StructField("league", T.StringType()),
            T.StructField("patterns", T.ArrayType(T.StringType())),
        ]
    ),
}

# Columns the attention reports need; the rest are descriptive or audit-only.
REPORT_SOURCES = ("entities", "tweet_about_entities", "twitter_sentiments", "vw_tweets")


FACT_SOURCES = {"tweet_about_entities", "twitter_sentiments", "vw_tweets"}

# Columns of JSON array text that some databases deliver as a list of texts.
JSON_LISTS = {("entities", "tags")}


class SchemaMismatch(ValueError):
    """A source file lacks a required column or stores it with an incompatible type."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(wanted, (T.LongType, T.IntegerType)) and isinstance(found, integral):
        return True
    if isinstance(wanted, T.TimestampType) and isinstance(found, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(wanted, T.DoubleType) and isinstance(found, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return _compatible(found.elementType, wanted.elementType)
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the relation's schema and project it to exactly that schema."""
    schema = schema or SCHEMAS[name]
    lists = [f.name for f in df.schema.fields if (name, f.name) in JSON_LISTS and isinstance(f.dataType, T.ArrayType)]
    df = df.withColumns({c: F.to_json(c) for c in lists}) if lists else df
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    bad = [f.name for f in schema.fields if not _compatible(found[f.name], f.dataType)]
    if bad:
        detail = ", ".join(f"{c} is {found[c].simpleString()}" for c in bad)
        raise SchemaMismatch(f"{name}: incompatible column type(s): {detail}")
    return df.select(
        *[
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read relation ``name`` below ``base`` and check its schema."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), name)


@dataclass
class Tables:
    """The source relations of one data set, read lazily on first use."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    stored_facts: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def with_stored_facts(self, facts: DataFrame) -> "Tables":
        """A copy whose reports read this fact table (partitioned by tweet_day) instead of joining sources."""
        return Tables(self.spark, self.base, dict(self._cache), facts)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some relations swapped (for example, filtered as known at an instant).

        A stored fact table is only carried over if none of the sources it was joined from is swapped.
        """
        facts = None if FACT_SOURCES & frames.keys() else self.stored_facts
        out = Tables(self.spark, self.base, dict(self._cache), facts)
        for name, df in frames.items():
            out._cache[name] = conform(df, name)
        return out

    @property
    def entities(self) -> DataFrame:
        return self["entities"]

    @property
    def tweets(self) -> DataFrame:
        return self["vw_tweets"]

    @property
    def links(self) -> DataFrame:
        return self["tweet_about_entities"]

    @property
    def labels(self) -> DataFrame:
        return self["twitter_sentiments"]

    @property
    def lineups(self) -> DataFrame:
        return self["lineups"]

    @property
    def roster_deliveries(self) -> DataFrame:
        return self["roster_deliveries"]

    @property
    def watchlist(self) -> DataFrame:
        return self["watchlist"]

    @property
    def run_steps(self) -> DataFrame:
        return self["run_steps"]

    @property
    def leagues(self) -> DataFrame:
        return self["leagues"]


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables built from in-memory frames (tests, other catalogs, JDBC reads)."""
    t = Tables(spark, "")
    for name, df in frames.items():
        t._cache[name] = conform(df, name)
    return t


def jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    partitions: dict[str, tuple[str, int, int, int]] | None = None,
    names: tuple[str, ...] = tuple(SCHEMAS),
) -> Tables:
    """Source relations read over JDBC (for example from the operational database).

    ``partitions`` maps a relation to (column, lower bound, upper bound,
    number of partitions) so large tables are read by many tasks in parallel
    ranges instead of one connection; filters written later are pushed into
    the database query where the dialect allows.
    """
    frames = {}
    for name in names:
        if partitions and name in partitions:
            col, lo, hi, n = partitions[name]
            df = spark.read.jdbc(url, name, column=col, lowerBound=lo, upperBound=hi, numPartitions=n,
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, name, properties=properties)
        frames[name] = df
    return from_frames(spark, **frames)
