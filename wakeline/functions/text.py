"""String functions for cleaning names and parsing numbers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column

# Unicode whitespace and the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a decimal number, "inf" or "infinity". Possessive quantifiers prevent backtracking on long invalid input.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def trim_name(name: ColumnLike) -> Column:
    """Strip all leading and trailing whitespace from a name. Spark's `trim` only removes spaces."""
    name = as_column(name).cast("string")
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    is_trimmed = name.between("!", "~") & F.substring(
        name.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.when(is_trimmed, name).otherwise(F.btrim(name, F.lit(WHITESPACE)))


def parse_number(text: ColumnLike) -> Column:
    """Parse a string as a double, returning null if it does not match `NUMBER_PATTERN`.

    A plain cast would also accept `NaN`, `7.5d`, `7.5f` and hexadecimal floats.
    """
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def normalise_name(name: ColumnLike) -> Column:
    """Normalise a name to its canonical form.

    Strips the `@` padding that transponders append, collapses repeated spaces, lowercases and
    applies NFC normalisation. Spark has no Unicode normalisation, so the last two steps run in a
    pandas UDF; apply this to distinct names rather than to every report.
    """

    @F.pandas_udf("string")
    def to_lower_nfc(names):
        return names.map(
            lambda n: unicodedata.normalize("NFC", n.lower()), na_action="ignore"
        )

    return to_lower_nfc(F.regexp_replace(F.rtrim(name, F.lit("@")), " +", " "))
