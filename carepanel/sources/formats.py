"""Read and write the Parquet, CSV and JSON extracts exchanged with analysts."""

from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from carepanel.functions import as_column
from carepanel.session import parse_schema

# Override Spark's CSV defaults, which escape with backslashes, trim values and split records at quoted line breaks.
_DEFAULT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WIDENING_TYPES = ("bigint", "double", "string")


def resolve_format(path: str, file_format: str | None = None) -> str:
    """Return ``file_format``, defaulting to the path's extension. Raises ``ValueError`` if it is unsupported."""
    resolved_format = (file_format or PurePosixPath(path).suffix).lstrip(".").lower()
    if resolved_format not in _DEFAULT_OPTIONS:
        raise ValueError(
            f"Unsupported format {resolved_format!r} for {path}: use {', '.join(_DEFAULT_OPTIONS)}"
        )
    return resolved_format


def read_extract(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read a file or folder. ``options`` are passed to Spark's reader and override the defaults.

    Each CSV file is read by a single task because its values may contain line breaks. If they do not, pass
    ``multiLine=False`` to make it splittable. JSON is read as JSON Lines; a pretty-printed array needs
    ``multiLine=True``. Malformed records fail the job instead of becoming null rows, unless ``mode`` is overridden.
    """
    resolved_format = resolve_format(path, file_format)
    return spark.read.load(
        path,
        resolved_format,
        schema,
        **({"mode": "FAILFAST"} | _DEFAULT_OPTIONS[resolved_format] | options),
    )


def read_column_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read column-oriented JSON files (``{column: {row label: value}}``), which pandas writes by default."""
    target_schema = parse_schema(schema)
    map_schema = StructType(
        [
            StructField(name, MapType(StringType(), StringType()))
            for name in target_schema.names
        ]
    )
    files = read_extract(spark, path, "json", map_schema, multiLine=True)
    columns = files.select(
        "_metadata.file_path",
        F.posexplode(F.array(*map(as_column, target_schema.names))),
    )
    cells_by_row = columns.select("file_path", "pos", F.explode("col")).groupBy(
        "file_path", "key"
    )
    rows = cells_by_row.agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "value"))).alias("row")
    )
    return rows.select(
        *(
            F.col("row")[index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(target_schema)
        )
    )


def write_extract(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    overwrite: bool = True,
    **options,
) -> None:
    """Write a folder of files that round-trips through :func:`read_extract`, except for empty strings in CSV."""
    resolved_format = resolve_format(path, file_format)
    df.write.save(
        path,
        resolved_format,
        "overwrite" if overwrite else "errorifexists",
        **(_DEFAULT_OPTIONS[resolved_format] | options),
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``_WIDENING_TYPES`` of the narrowest type that can represent ``value``."""
    is_integer = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return (
        F.when(is_integer, 0)
        .when(value.rlike(_NUMBER_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame to ``bigint``, ``double`` or ``string`` based on all its values.

    This is stricter than Spark's ``inferSchema``, which treats ``35d`` and ``NaN`` as numbers.
    """
    type_indices = df.agg(
        *(F.max(_narrowest_type_index(as_column(name))) for name in df.columns)
    ).first()
    types = [
        "string" if index is None else _WIDENING_TYPES[index] for index in type_indices
    ]
    return df.select(
        *(
            as_column(name).cast(type_).alias(name)
            for name, type_ in zip(df.columns, types)
        )
    )
