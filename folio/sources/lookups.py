"""Reading the three lookups: countries from CSV, languages from tab-separated text, gender literals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas

# The gender codes of the site's user table and their names.
GENDER_ROWS = [(0, "unknown"), (1, "female"), (2, "male")]


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Country list from CSV with one header line (skipped whatever it says): name, code.

    Names may be quoted and hold commas, apostrophes and accents; codes lose trailing blanks.
    """
    df = (spark.read.schema(schemas.COUNTRIES)
          .options(header="true", enforceSchema="true", quote='"', escape='"', mode="FAILFAST",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
          .csv(path))
    return df.select("name", F.rtrim("code").alias("code"))


def read_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language list from tab-separated text with one header line: code, name, inverted name.

    Fields are split on tabs only; quote characters and commas are ordinary text.
    """
    df = (spark.read.schema(schemas.LANGUAGES)
          .options(header="true", enforceSchema="true", sep="\t", quote="", escape="",
                   mode="FAILFAST", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
          .csv(path))
    return df.select(F.rtrim("code").alias("code"), "name", "name_revert")


def gender_lookup(spark: SparkSession) -> DataFrame:
    """The three gender codes and names."""
    return spark.createDataFrame(GENDER_ROWS, schemas.GENDER)
