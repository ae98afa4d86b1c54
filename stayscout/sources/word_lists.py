"""Sentiment word lists as plain delimited text."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    split,
    trim,
    when,
)

from stayscout.functions.numbers import decimal_number

_MODIFIERS = ("boost", "damp", "negate")


def read_word_list(spark: SparkSession, path: str, delimiter: str = "\t") -> DataFrame:
    """Read a UTF-8 file of ``token, weight[, kind]`` lines as the lexicon table.

    Headers, quoting and comments are not supported, and blank lines are skipped. The kind is
    ``word`` unless the third field is ``boost``, ``damp`` or ``negate``, so lists with extra
    numeric columns work unchanged. A line without a weight raises an error that quotes the line.
    """
    line = col("value")
    fields = split(line, re.escape(delimiter))
    kind = trim(get(fields, 2))
    weight = decimal_number(trim(get(fields, 1)))
    missing_weight_error = raise_error(
        concat(lit(f"A line of {path} has no weight: "), line)
    )
    lines = spark.read.text(path).filter(line.rlike(r"\S"))
    return lines.select(
        fields[0].alias("token"),
        when(kind.isin(*_MODIFIERS), kind).otherwise("word").alias("kind"),
        coalesce(weight, missing_weight_error).alias("weight"),
    )
