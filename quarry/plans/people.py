"""JSON-lines jobs: typed person records, tag flattening and a preview.

Bodies are parsed once into Spark's variant type; members are then typed
by inspecting the variant, so a quoted age, ``31.0`` or a padded name are
handled by built-in expressions without inferring a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.operators import keyed, ordering
from quarry.operators.parse import parse_people, rejected, valid
from quarry.session import run_folder
from quarry.sources.tables import PEOPLE, read_table

PERSON = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("age", IntegerType(), True),
    ]
)


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``parse_people`` of every body; of a repeated member name the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return parse_people(read_table(spark, tables_dir, PEOPLE).select("line_id", "body"))


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record bodies typed as ``line_id, name, age``."""
    parsed = person_records(spark, tables_dir)
    return keyed.conform_schema(valid(parsed).select("line_id", "name", "age"), PERSON)


def load_people_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed people; lines that are not one JSON object go to a quarantine table."""
    folder = run_folder(spark, "load_people_json", out)
    parsed = person_records(spark, tables_dir)
    rejected(parsed, PEOPLE, raw="body").write.parquet(f"{folder}/quarantine")
    return keyed.conform_schema(valid(parsed).select("line_id", "name", "age"), PERSON)


def flatten_person_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag: a string tag is one row at position 0, a list gives
    one row per element (non-strings give a null tag)."""
    parsed = valid(person_records(spark, tables_dir))
    tags = parsed.select("line_id", F.variant_get("doc", "$.tags", "variant").alias("tags"))
    flat = keyed.flatten_mixed(tags, "tags", out="item", pos="pos")
    tag = F.when(F.schema_of_variant("item") == "STRING", F.variant_get("item", "$", "string"))
    return flat.select("line_id", F.col("pos").cast("int").alias("pos"), tag.alias("tag"))


def preview_people(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed people by line id: a top-k, not a full sort."""
    return ordering.preview(people(spark, tables_dir), n, [F.col("line_id")])
