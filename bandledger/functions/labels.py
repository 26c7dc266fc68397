"""Code-to-label mapping, and predicates for speed tiers and technologies."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandledger import codes
from bandledger.functions.numbers import ColumnOrName, as_column


def decode(
    code: ColumnOrName, labels: Mapping, default: Column | str | None = None
) -> Column:
    """Map a code to its label. Unknown codes map to ``default``: a literal, a column or null."""
    code_col = as_column(code)
    (first_code, first_label), *remaining = labels.items()
    label_expr = F.when(code_col == first_code, first_label)
    for known_code, label in remaining:
        label_expr = label_expr.when(code_col == known_code, label)
    return label_expr.otherwise(default)


def not_in(value: ColumnOrName, excluded: Iterable) -> Column:
    """Check that a value is not in ``excluded``. Unlike SQL ``NOT IN``, null returns true."""
    return as_column(value).isNull() | ~as_column(value).isin(*excluded)


def technology_label(code: ColumnOrName = "technology") -> Column:
    """Map a technology code to its label, or to ``OTHER_TECHNOLOGY`` if it is unknown."""
    return decode(code, codes.TECHNOLOGY_LABELS, codes.OTHER_TECHNOLOGY)


def is_technology(*labels: str) -> Column:
    """Check whether a row's ``technology`` code matches any of the given labels."""
    return F.col("technology").isin([codes.TECHNOLOGY_CODES[label] for label in labels])


def meets_tier(
    download: ColumnOrName, upload: ColumnOrName, tier: tuple[float, float]
) -> Column:
    """Check whether both speeds meet a tier. A null speed returns false or null, never true."""
    return (as_column(download) >= tier[0]) & (as_column(upload) >= tier[1])


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest (``initcap`` does this per word)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
