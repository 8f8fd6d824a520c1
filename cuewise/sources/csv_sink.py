"""The training set as one CSV file with a header line.

Fields that hold commas, quotes or line breaks are quoted and quotes are doubled; leading
and trailing spaces are kept; an empty string is written as an empty quoted field. Reading
back uses the same conventions and turns any null into ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASET_COLUMNS = ["target", "pair_key", "evidence", "context_ids", "context_text"]

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_dataset_csv(dataset: DataFrame, output_dir: str, columns: list[str] | None = None,
                      single_file: bool = True) -> None:
    """Replace ``output_dir`` with the CSV data of ``dataset``.

    By default the folder holds exactly one data file, as consumers of the training set
    expect: earlier stages keep their parallelism and only the final rows are gathered into
    the one task that writes it. The set has at most one row per speaker pair, but when
    that is still too much for one writer, ``single_file=False`` writes one file per
    partition in parallel; every file then has its own header line and reading the folder
    back gives the same rows.
    """
    cols = columns or DATASET_COLUMNS
    out = dataset.select(*cols)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(output_dir)


def read_dataset_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written training set back, with nulls as ''."""
    cols = columns or DATASET_COLUMNS
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols])
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
