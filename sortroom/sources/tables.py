"""Read input tables with explicit schemas. Each is stored as `NAME.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from sortroom import schemas
from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table. Schema columns missing from its files are read as null."""
    path = filesystem.escape_glob(get_table_path(data_dir, table_name))
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(path)


def read_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the email store in a data folder, or return an empty DataFrame if there is none."""
    if not filesystem.exists(spark, get_table_path(data_dir, "emails")):
        return create_local_dataframe(spark, [], schemas.EMAILS)
    return read_table(spark, data_dir, "emails")
