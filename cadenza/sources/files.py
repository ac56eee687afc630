"""Raw input files read with the target's schema, never inferring types.

The file names the columns; the target declares their types and defaults.  Columns the file
lacks take their default (or null), and columns the target lacks are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row; quoted fields may hold commas, quotes (doubled) and JSON.

    Every column is read as text and then cast to the target type by name.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").csv(path))
    return stage_with_defaults(raw, schema)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files holding one JSON array of objects each; an empty array yields no rows."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def stage_with_defaults(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Align ``df`` to ``schema`` by column name: cast present columns, default absent ones."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) and dict(df.dtypes)[f.name] == "string":
                c = F.from_json(c, f.dataType)
            else:
                c = c.cast(f.dataType)
        else:
            c = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls by the column defaults (a column default applies to missing values)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns})


# Quotes are doubled inside quoted fields; a field without quotes and text is null, and "" is an empty text.
_CSV = {"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\u0001null", "emptyValue": "", "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_record"}


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def _with_faults(rows: DataFrame, schema: T.StructType, broken: Column, other: str) -> DataFrame:
    """Name the fault of each row that kept its ``_record``: ``other``, or the first column whose ``_text`` does not suit its type."""
    unsuited = [F.when(F.col(f"_text.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in schema]
    fault = F.when(F.col("_record").isNotNull(), F.when(broken, F.lit(other)).otherwise(F.coalesce(*unsuited, F.lit(other))))
    return rows.select(*schema.names, fault.alias("fault"), F.col("_record").alias("record"))


def csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of CSV files with a header, typed by ``schema``, with ``fault`` and ``record``.

    Sound records have neither.  Others keep their whole text in ``record``; ``fault`` is ``fields`` where their number is wrong, else the first
    column whose text does not suit its type.  Since quoted fields may hold line breaks, each file is read by one task: write
    many files rather than a huge one.
    """
    typed = (spark.read.schema(T.StructType([*schema, T.StructField("_record", T.StringType())]))
             .options(**_CSV, header="true", columnPruning="false").csv(path))
    text = T.StructType([*_as_text(schema), T.StructField("_record", T.StringType())])
    again = typed.withColumn("_text", F.from_csv("_record", text.toDDL(), _CSV))
    return _with_faults(again, schema, F.col("_text._record").isNotNull(), "fields")


def json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every object of files that hold a JSON array each, typed by ``schema``, with ``fault`` and ``record`` as in ``csv_records``.

    Elements that are no objects have the fault ``json``, and so has a file that is no array: it counts as one record.
    """
    files = spark.read.text(path, wholetext=True).select("value", F.from_json("value", "array<string>").alias("objects"))
    records = files.select(F.explode(F.coalesce("objects", F.array("value"))).alias("text"))
    typed = T.StructType([*schema, T.StructField("_record", T.StringType())])
    parsed = records.select(F.from_json("text", typed, {"columnNameOfCorruptRecord": "_record"}).alias("_typed"),
                            F.from_json("text", _as_text(schema)).alias("_text"), "text")
    rows = parsed.select(*[F.col(f"_typed.{c}") for c in schema.names], "_text",
                         F.when(F.col("_typed").isNull() | F.col("_typed._record").isNotNull(), F.coalesce("text", F.lit("null"))).alias("_record"))
    return _with_faults(rows, schema, F.lit(False), "json")


def import_records(records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store the sound records under ``root``/accepted and the others, with fault and text, under ``root``/quarantine; returns both."""
    spark = records.sparkSession
    records.write.partitionBy("fault").parquet(f"{root}/read")
    read = spark.read.schema(records.schema).parquet(f"{root}/read")
    read.where("fault is null").drop("fault", "record").write.parquet(f"{root}/accepted")
    read.where("fault is not null").write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/accepted"), spark.read.parquet(f"{root}/quarantine")
