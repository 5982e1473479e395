"""Text rules of the CSV loader, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reader's default missing-value tokens: a field whose whole text equals one
# of these is missing.  Case-sensitive, no trimming.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

# A production code: two capitals A-Z and three decimal digits (any script's
# decimal digits, as Python's \d), nothing before or after; \z so that a
# trailing line break does not pass.
CODE_PATTERN = r"^[A-Z]{2}\p{Nd}{3}\z"

# Number shapes used by type inference (ASCII digits).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SHORT_NUMBER_PATTERN = r"^(-?[1-9][0-9]*|0|-?(0|[1-9][0-9]*)\.[0-9]*[1-9])\z"
BOOLEAN_TEXTS = ["True", "true", "TRUE", "False", "false", "FALSE"]
TRUE_TEXTS = ["True", "true", "TRUE"]

# A comma and the field after it, in which quoted stretches may hold commas.  The
# possessive repeats never go back, so a record may have any number of quotes.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def null_if_token(c: Column) -> Column:
    """Null when the whole text is a missing-value token."""
    return F.when(~c.isin(NULL_TOKENS), c)


def is_valid_code(c: Column) -> Column:
    """True when the text is a well-formed production code; false for null."""
    return F.coalesce(c.rlike(CODE_PATTERN), F.lit(False))


def _unquote(f: Column) -> Column:
    enclosed = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return (F.when(enclosed, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
            .when(f.startswith('"'), F.regexp_replace(f, '"("?)', "$1"))
            .otherwise(f))


def csv_split(text: Column) -> Column:
    """Fields of one CSV record: split at commas outside quotes, then unquote.

    Enclosing quotes are removed and a doubled quote inside becomes one quote.
    A record with no quote takes the plain split.
    """
    plain = F.split(text, ",", -1)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)), _unquote)
    return F.when(F.instr(text, '"') == 0, plain).otherwise(quoted)


def quote_parity(text: Column) -> Column:
    """1 when the line holds an odd number of double quotes, else 0."""
    return ((F.length(text) - F.length(F.regexp_replace(text, '"', ""))) % 2).cast("int")


def canonical_number_text(v: Column) -> Column:
    """Shortest plain decimal text of a number given as text: 007 and 7.0 -> '7', 5e-4 -> '0.0005'.

    Digits are kept as written, however many there are, so long ids stay distinct.
    Only exponent forms pass through an 8-byte float.
    """
    d = v.try_cast("double")
    wide = (F.abs(d) >= 1e19) | ((d != 0) & (F.abs(d) < 1e-15))
    plain = F.when(~v.rlike("[eE]"), v).when(wide, F.lit(None)).otherwise(d.try_cast("decimal(38,18)").cast("string"))
    short = F.regexp_replace(plain, r"^\+?(-?)(?:0*(?=[0-9]))?", "$1")
    short = F.regexp_replace(short, r"(?:\.0*|(\.[0-9]*[1-9])0*)\z", "$1")
    short = F.regexp_replace(short, r"^(-?)(?=\.)", "$10")
    # Most numbers are written that way already, which one search tells.
    return F.when(v.rlike(SHORT_NUMBER_PATTERN), v).when(plain.isNull(), d.cast("string")).when(d == 0, F.lit("0")).otherwise(short)
