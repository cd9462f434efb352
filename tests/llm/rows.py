"""Small made-up documents for the text operators' tests."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list, source: str | None = "a") -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, source, None) for i, t in pairs], SCHEMA)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with further columns named like an operator's own."""
    return docs.selectExpr("*", *[f"'x' AS `{n}`" for n in names])


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
