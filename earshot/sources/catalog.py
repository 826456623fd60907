"""The relational catalog: declared schemas and typed readers.

Every table is read from ``<root>/<name>.parquet``.  The file's own schema is
checked against the declared one first (a missing column or an incompatible
type fails the read); then the declared columns are selected, in order and
with their declared types, so that column pruning and filter push-down reach
the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.session import configure, ship_library

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "projects": _schema(("id", L), ("name", S)),
    "monitoring_stations": _schema(("id", L), ("project_id", L), ("name", S)),
    "equipment": _schema(("serial_number", S), ("station_id", L)),
    "sound_labels": _schema(("id", L), ("name", S)),
    "users": _schema(("id", L), ("name", S)),
    "ml_models": _schema(("id", L), ("project_id", L), ("name", S)),
    "model_iterations": _schema(
        ("id", L), ("model_id", L), ("updated", TS), ("description", S), ("status", S), ("accuracy", D)
    ),
    "model_labels": _schema(("iteration_id", L), ("label_id", L), ("combine_with_id", L)),
    "audio_files": _schema(("name", S), ("path", S), ("sn", S), ("uploaded", TS)),
    "labeled_clips": _schema(
        ("file_name", S),
        ("offset", D),
        ("label_id", L),
        ("sub_label_id", L),
        ("user_id", L),
        ("certain", T.BooleanType()),
        ("notes", S),
        ("modified", TS),
    ),
    "lake_files": _schema(
        ("path", S), ("name", S), ("modified", TS), ("length", L), ("content", T.BinaryType())
    ),
    "staged_scores": _schema(
        ("iteration_id", L), ("file_name", S), ("path", S), ("name", S), ("results_json", S)
    ),
}

# Integer and float widths that may be widened losslessly to the declared type.
_WIDENS = {
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "int": {"tinyint", "smallint", "int"},
    "double": {"float", "double", "tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp_ntz", "timestamp"},
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an incompatible type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    stored = {f.name: f.dataType.simpleString() for f in actual.fields}
    for field in declared.fields:
        want = field.dataType.simpleString()
        have = stored.get(field.name)
        if have is None:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        if have != want and have not in _WIDENS.get(want, set()):
            raise SchemaMismatch(f"{name}: column {field.name!r} is {have}, expected {want}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and select its columns."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalog table with its declared schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(name, df)


class Catalog:
    """Lazy access to the catalog tables under one root folder.

    Each attribute is a DataFrame over the stored table; nothing is read until
    an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        ship_library(spark)
        configure(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("monitoring_stations")

    @cached_property
    def equipment(self) -> DataFrame:
        return self.table("equipment")

    @cached_property
    def sound_labels(self) -> DataFrame:
        return self.table("sound_labels")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def ml_models(self) -> DataFrame:
        return self.table("ml_models")

    @cached_property
    def iterations(self) -> DataFrame:
        return self.table("model_iterations")

    @cached_property
    def model_labels(self) -> DataFrame:
        return self.table("model_labels")

    @cached_property
    def audio_files(self) -> DataFrame:
        return self.table("audio_files")

    @cached_property
    def labeled_clips(self) -> DataFrame:
        return self.table("labeled_clips")

    @cached_property
    def lake_files(self) -> DataFrame:
        return self.table("lake_files")

    @cached_property
    def staged_scores(self) -> DataFrame:
        return self.table("staged_scores")


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """The catalog stored as Parquet tables under ``root``."""
    return Catalog(spark, root)
