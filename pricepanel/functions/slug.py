"""URL slugs of card, set and number texts for chart-page addresses.

slug(t): Unicode NFKD decomposition with non-ASCII characters dropped; each
``'`` becomes ``%27``; runs of ``-`` collapse to one and are trimmed at both
ends; ``.`` is deleted; lower-case; each space becomes ``-``.  The order
matters: spaces are turned into hyphens last, so they are not collapsed.

Only the decomposition needs Python (Spark has no normalization function);
it runs as an Arrow-batched pandas UDF, and callers apply it to distinct
texts, not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def ascii_fold(texts: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character."""
    return texts.map(lambda t: None if t is None else
                     unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii"))


def slug_after_fold(folded: Column) -> Column:
    """The ASCII-only steps of the slug, on an already folded text."""
    s = F.replace(folded, F.lit("'"), F.lit("%27"))
    s = F.regexp_replace(s, "-+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    s = F.replace(s, F.lit("."), F.lit(""))
    s = F.lower(s)
    return F.replace(s, F.lit(" "), F.lit("-"))


NON_ASCII = "[^\\x00-\\x7F]"


def with_slugs(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add slug columns (``{target: source}``); Python sees only rows holding non-ASCII text.

    Rows whose sources are all ASCII take the pure-JVM path; the rest go
    through the folding UDF.  A filter and a union, no shuffle.
    """
    has_non_ascii = F.lit(False)
    for source in columns.values():
        has_non_ascii = has_non_ascii | F.coalesce(F.col(source).rlike(NON_ASCII), F.lit(False))
    plain = df.filter(~has_non_ascii).withColumns(
        {target: slug_after_fold(F.col(source)) for target, source in columns.items()})
    folded = df.filter(has_non_ascii).withColumns(
        {target: slug_after_fold(ascii_fold(F.col(source))) for target, source in columns.items()})
    return plain.unionByName(folded)
