"""Settling column types for topics whose JSON gains members over time.

Type rules for one member over all records of a topic (JSON null values are
ignored; a member that is always null gets no type yet and waits):

* every value a JSON string            -> string
* every value a whole number written without fraction or exponent -> bigint
* every value a number, any with a fraction or exponent -> double
* any other mix                        -> string
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_dir, prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog, SchemaChangeError
from orderlake.sources.topics import decodable, read_log, stream_log, with_payload
from orderlake.streaming.ingest import FILES_PER_BATCH
from orderlake.streaming.runner import run_available

# Landed records: the payload as it is, and the kind of each member's value.
LANDED = "topic string, partition int, offset bigint, members variant, kinds map<string,string>, batch int"
# Types of new values that go with a column of each type.
BECOMES = {"string": {"string"}, "bigint": {"bigint", "double"}, "double": {"bigint", "double"}}


def _kind(v: Column, written: Column) -> Column:
    """Kind of a member's value; ``written`` is its text in the payload, since
    a parsed ``5.0`` no longer shows its fraction."""
    t = F.schema_of_variant(v)
    whole = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return (
        F.when(F.is_variant_null(v), F.lit(None))
        .when(t == "STRING", "string")
        .when(whole & ~F.coalesce(written, F.lit("")).rlike("[.eE]"), "integer")
        .when(whole | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "fraction")
        .otherwise("other")
    )


def with_kinds(log: DataFrame) -> DataFrame:
    """The records of a log that hold a JSON object: position, ``members`` and
    ``kinds``, which maps each top-level name to the kind of its value."""
    recs = with_payload(log)
    values = F.struct(F.try_variant_get("parsed", "$", "map<string,variant>").alias("read"), F.from_json("text", "map<string,string>").alias("written"))
    # Inside a one-element list, both maps are made once for each record, not for each member.
    kinds = F.transform(F.array(values), lambda x: F.transform_values(x["read"], lambda name, v: _kind(v, F.element_at(x["written"], name))))
    return recs.where(decodable(recs)).select("topic", "partition", "offset", F.col("parsed").alias("members"), kinds[0].alias("kinds"))


def member_kinds(records: DataFrame) -> DataFrame:
    """Per topic and member: how many records contain it (even as null) and the
    kinds of its values."""
    return records.select("topic", F.explode("kinds").alias("column_name", "kind")).groupBy("topic", "column_name").agg(
        F.count(F.lit(1)).alias("records_with"), F.collect_set("kind").alias("kinds")
    )


def member_types(kinds: DataFrame) -> DataFrame:
    """The type that suits all values of each member; members that never had a
    value have none yet and are left out."""
    only = lambda *allowed: F.size(F.array_except("kinds", F.array(*map(F.lit, allowed)))) == 0
    data_type = (
        F.when(only("string"), "string").when(only("integer"), "bigint").when(only("integer", "fraction"), "double").otherwise("string")
    )
    return kinds.where(F.size("kinds") > 0).select("topic", "column_name", data_type.alias("data_type"), "records_with")


class MemberTable:
    """All topics' records as they were sent, in Parquet files by batch and topic.

    A payload is parsed once and stored as one VARIANT value.  Columns and their
    types are settled on reading, from the kinds of all values so far: a member's
    first value adds its column, rows landed before read it as NULL, and whole
    numbers followed by fractions turn the column into doubles.  A topic's
    number of members is all that passes through the driver.

    A column that had a type when the run began keeps its kind: a batch that
    would turn numbers into text, or text into anything else, fails with
    ``SchemaChangeError`` and lands nothing.  Only a resumed run has such columns,
    and only it looks at a batch before landing it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/members"
        self.known = {(t, m): found for t, m, found, _ in self.columns().collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch; repeated, it replaces its own files."""
        records = with_kinds(batch)
        if self.known:
            for topic, member, found, _ in member_types(member_kinds(records)).collect():
                before = self.known.get((topic, member), found)
                if found not in BECOMES[before]:
                    raise SchemaChangeError(f"member {member!r} of topic {topic!r} changes type from {before} to {found}")
        records.write.mode("overwrite").partitionBy("topic").parquet(f"{self.path}/batch={batch_id}")

    def records(self) -> DataFrame:
        """Everything landed."""
        try:
            return self.spark.read.schema(LANDED).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LANDED.replace("members variant", "members string"))  # no batch yet

    def columns(self) -> DataFrame:
        """``topic, column_name, data_type, records_with`` of all that landed."""
        return member_types(member_kinds(self.records()))

    def read(self, topic: str) -> DataFrame:
        """One topic's table: a column for each member, and ``_record`` with its
        position.  Names that differ only in case are different columns, which
        takes ``spark.sql.caseSensitive`` to tell apart."""
        columns = sorted((m, t) for _, m, t, _ in self.columns().where(F.col("topic") == topic).collect())
        members = F.try_variant_get("members", "$", "map<string,variant>")
        return self.records().where(F.col("topic") == topic).select(members.alias("members"), F.struct("partition", "offset").alias("_record")).select(
            *[F.try_variant_get(F.element_at("members", F.lit(m)), "$", t).alias(m) for m, t in columns], "_record"
        )


def stream_schema_evolution_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream every topic into a table that widens with its members, and list
    the columns.  With the ``work_dir`` of an earlier run, only new records are
    added."""
    prepare(spark)
    root = work_dir or new_run_dir(spark, "schema-evolution")
    table = MemberTable(spark, root)
    run_available(stream_log(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet", FILES_PER_BATCH), table, f"{root}/checkpoint")
    return table.columns()


def member_arrivals(log: DataFrame) -> list:
    """Create times at which some member first carries a non-null value in
    its topic, after the topic's first record (sorted, one per distinct time;
    at most one per topic and member)."""
    recs = with_payload(log)
    members = recs.where(decodable(recs)).select(
        "topic", "timestamp",
        F.explode(F.try_variant_get("parsed", "$", "map<string,variant>")).alias("member", "v"),
    ).where(~F.is_variant_null("v"))
    first = members.groupBy("topic", "member").agg(F.min("timestamp").alias("first_ts"))
    starts = log.groupBy("topic").agg(F.min("timestamp").alias("topic_start"))
    changes = first.join(starts, "topic").where(F.col("first_ts") > F.col("topic_start"))
    return [r[0] for r in changes.select("first_ts").distinct().orderBy("first_ts").collect()]


def schema_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained log in create-time order into empty tables,
    committing a batch at each moment a member first carries a value (so
    every schema change gets its own version), then list the versions at
    which a table's schema changed, with the schema before and after."""
    from orderlake.plans.branching import schema_change_history
    from orderlake.streaming.ingest import Lander

    prepare(spark)
    log = read_log(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet")
    catalog = Catalog.create(spark, new_run_dir(spark, "schema-history"), {})
    lander = Lander(catalog, f"{catalog.root}/replay")
    cuts = member_arrivals(log)
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = log
        if lo is not None:
            part = part.where(F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("timestamp") < F.lit(hi))
        lander(part, i)
    return schema_change_history(catalog)


STREAM_SCHEMA_EVOLUTION_SQL = """
WITH r AS (SELECT topic, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM topic_log),
     o AS (SELECT topic, v FROM r WHERE json_type(v) = 'OBJECT'),
     m AS (SELECT topic, k AS member, json_type(v, '$."' || k || '"') AS t,
                  json_extract(v, '$."' || k || '"')::VARCHAR AS txt
           FROM (SELECT topic, v, unnest(json_keys(v)) AS k FROM o)),
     c AS (SELECT topic, member, t,
                  CASE WHEN t = 'VARCHAR' THEN 'string'
                       WHEN t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
                       WHEN t = 'DOUBLE' THEN 'fraction'
                       WHEN t = 'NULL' THEN NULL ELSE 'other' END AS kind FROM m),
     g AS (SELECT topic, member, count(*) AS records_with, list_distinct(list(kind)) AS kinds FROM c GROUP BY ALL)
SELECT topic, member AS column_name,
       CASE WHEN kinds = ['string'] THEN 'string'
            WHEN list_has_all(['integer'], kinds) THEN 'bigint'
            WHEN list_has_all(['integer', 'fraction'], kinds) THEN 'double'
            ELSE 'string' END AS data_type,
       records_with
FROM g WHERE len(kinds) > 0
"""
