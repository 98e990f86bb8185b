"""Unicode-aware text expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom import vocabulary

# Unicode whitespace. Spark's trim only removes U+0020, but prices often contain the others.
WHITE_SPACE = (
    " \t\n\v\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
PARTICLE = rf"(?i)\A(?:{'|'.join(vocabulary.FRENCH_PARTICLES)})\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_default(value: Column | str, default: object = "") -> Column:
    """Replace null with ``default``."""
    return F.coalesce(value, F.lit(default))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return or_default(F.rlike(text, F.lit(r"(?U)\S")), False)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    return reduce(or_, [text.contains(word) for word in keywords])


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(cond, label) for label, cond in conditions.items()], F.lit(default)
    )


def label_by_keywords(
    text: Column, keywords: Mapping[str, Iterable[str]], default: str | None = None
) -> Column:
    """Return the first label with a keyword in the text, or ``default`` if none match."""
    return first_matching_label(
        {label: contains_any(text, keywords[label]) for label in keywords}, default
    )


def capitalise(word: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters, so "m'zor-PLAGE" becomes "M'Zor-Plage"."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{LC}+|\P{LC}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def french_title_case(text: Column | str) -> Column:
    """Capitalise words and collapse whitespace, lowercasing non-leading particles such as "de"."""

    def recase(word: Column, index: Column) -> Column:
        is_particle = (index > 0) & word.rlike(PARTICLE)
        return F.when(is_particle, F.lower(word)).otherwise(capitalise(word))

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0), recase), " "
    )
