"""Splitting tab-separated lines and parsing their fields.

Two reading regimes exist:

* strict: trailing empty fields are dropped, a line is valid only with exactly the expected
  number of fields, and a malformed number inside a valid line fails the job;
* lenient: fields are taken by position, and an empty, missing or unparseable field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An int field: optional sign, ASCII digits, nothing else (no spaces).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A double field: decimal or exponent notation, NaN or Infinity, with an optional sign.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def strict_fields(line: Column) -> Column:
    """Split on TAB after removing trailing TABs, as Java's ``String.split`` does.

    A blank line yields one empty field.
    """
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def raw_fields(line: Column) -> Column:
    """Split on every TAB, keeping empty fields."""
    return F.split(line, "\t", -1)


def lenient_int(text: Column) -> Column:
    """The int value of ``text``, or null when it is not a sign and digits within int range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def lenient_double(text: Column) -> Column:
    """The double value of ``text``, or null when it is not a decimal, exponent, NaN or Infinity."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def strict_int(text: Column, what: str) -> Column:
    """Like :func:`lenient_int`, but a bad value raises an error that fails the job."""
    return F.coalesce(lenient_int(text), _fail(text, what).cast("int"))


def strict_double(text: Column, what: str) -> Column:
    """Like :func:`lenient_double`, but a bad value raises an error that fails the job."""
    return F.coalesce(lenient_double(text), _fail(text, what).cast("double"))


def _fail(text: Column, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed {what}: '"), F.coalesce(text, F.lit("")), F.lit("'")))


def with_fields(df: DataFrame, keep, fields: Column, name: str = "_f") -> DataFrame:
    """``df`` reduced to the ``keep`` columns plus the split ``fields`` as column ``name``.

    The split array comes out of a one-element generator, so it is computed once per row:
    Catalyst pushes later filters (including the not-null checks it infers for join keys)
    down to this point but cannot copy the split expression into them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(fields.alias(name)))))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def film_key(title: Column, year: Column) -> Column:
    """Film key as text: the title, '_' and the year in plain decimal."""
    return F.concat(title, F.lit("_"), year.cast("string"))
