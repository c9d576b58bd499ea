"""Key validation and quarantine.

A row whose natural key is NULL is flagged ``invalid``; it stays in bronze, is
copied to a quarantine table with every column, and never reaches silver. An
empty or blank key is still ``valid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAG = "id_validation"


def flag_validity(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(
        FLAG, F.when(F.col(key).isNull(), F.lit("invalid")).otherwise(F.lit("valid"))
    )


def quarantine(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col(FLAG) == "invalid")


def keep_valid(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col(FLAG) == "valid").drop(FLAG)
