"""Typed readers for the passenger tables.

Every table is read with an explicit schema, so a changed export fails loudly
instead of silently changing types, and Parquet column pruning and filter
pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..errors import ColumnNotFoundError

KEY = "PassengerId"
LABEL = "Survived"

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]
PASSENGER_COLUMNS = [f.name for f in PASSENGER_FIELDS]

TRAIN_SCHEMA = T.StructType(PASSENGER_FIELDS)
TEST_SCHEMA = T.StructType([f for f in PASSENGER_FIELDS if f.name != LABEL])

MANIFEST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CATEGORY_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("group_value", T.StringType()),
    ]
)

SCHEMAS = {
    "passenger_train": TRAIN_SCHEMA,
    "passenger_test": TEST_SCHEMA,
    "manifest_lines": MANIFEST_LINES_SCHEMA,
    "category_groups": CATEGORY_GROUPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    A declared schema would read a column missing from the files as NULLs, so
    the files' own column names (footer metadata only) are checked first and
    a missing column fails before any work, naming every requested column.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in schema.names if c not in present]
    if missing:
        raise ColumnNotFoundError(schema.names, missing)
    return spark.read.schema(schema).parquet(path)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse re-sent copies (rows equal in the key are equal in every column).

    Whole-row ``distinct`` plans as a hash aggregate with map-side partial
    de-duplication (a key-only ``dropDuplicates`` keeps ``first`` of string
    columns and falls back to sort-based aggregation); the passenger key is
    unique per passenger, so no partition is hot.
    """
    return df.distinct()


def _read_passenger_table(spark, data_dir, name, distinct, columns):
    df = read_table(spark, data_dir, name)
    if columns is not None:
        present = [c for c in columns if c in df.columns]
        df = df.select(*([KEY] if KEY not in present else []), *present)
    return distinct_rows(df) if distinct else df


def read_train(spark: SparkSession, data_dir: str, distinct: bool = True,
               columns: list[str] | None = None) -> DataFrame:
    """Labelled passengers; ``columns`` (the key is always kept) prunes the scan
    before copies are collapsed."""
    return _read_passenger_table(spark, data_dir, "passenger_train", distinct, columns)


def read_test(spark: SparkSession, data_dir: str, distinct: bool = True,
              columns: list[str] | None = None) -> DataFrame:
    """Unlabelled passengers; ``columns`` as in :func:`read_train` (Survived is ignored)."""
    return _read_passenger_table(spark, data_dir, "passenger_test", distinct, columns)


def tagged_union(
    train: DataFrame,
    test: DataFrame,
    split_col: str = "split",
    tags: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Union by column name with a split tag; columns absent on one side are NULL.

    Output columns: the tag, then the train columns in their order.
    """
    left = train.withColumn(split_col, F.lit(tags[0]))
    right = test.withColumn(split_col, F.lit(tags[1]))
    out = left.unionByName(right, allowMissingColumns=True)
    return out.select(split_col, *[c for c in train.columns if c != split_col])


def read_passengers(spark: SparkSession, data_dir: str, distinct: bool = True,
                    columns: list[str] | None = None) -> DataFrame:
    """Train and test passengers in one tagged table (``split`` = train / test)."""
    return tagged_union(
        read_train(spark, data_dir, distinct, columns), read_test(spark, data_dir, distinct, columns)
    )


def read_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_groups").dropDuplicates(
        ["field", "raw_value"]
    )
