"""Register folders as external tables in the session catalog so they can be queried with SQL."""

import re

from tillwatch.sources.files import Location

_TABLE_NAME = re.compile(r"(?:[A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a plain 'table' or 'database.table'; raise ValueError otherwise."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"expected 'table' or 'database.table', got {name!r}")
    return name


def location_literal(folder: Location) -> str:
    """Return the folder's fully qualified URI as a SQL string literal.

    The catalog would resolve a relative path to the wrong location.
    """
    return "'" + folder.full_uri().replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    name: str, folder: Location, schema: str, file_format: str, by: str
) -> None:
    """Create an external table partitioned by the column ``by``, if it does not exist.

    Raises ValueError if the table is already registered at a different location.
    """
    spark = folder.spark
    location = location_literal(folder)
    database, _, _ = validate_table_name(name).rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {file_format} PARTITIONED BY ({by}) "
        f"LOCATION {location} TBLPROPERTIES (folder = {location})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {name} (folder)").first().value
        != folder.full_uri()
    ):
        raise ValueError(f"{name} is declared over another folder; drop it first")
