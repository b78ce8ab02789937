"""Text expressions used to clean feed values.

All are built-in Spark column expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs,
# newlines, no-break spaces and the like), plus the ASCII information
# separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# A maximal run of letters of any script, or a maximal run of anything else.
_LETTER_OR_OTHER_RUN = r"\p{L}+|\P{L}+"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_email(col: Column) -> Column:
    """Lower-case an email and strip its surrounding white space."""
    return F.lower(strip_space(col))


def or_empty(col: Column) -> Column:
    """NULL or missing text becomes the empty string."""
    return F.coalesce(col, F.lit(""))


def title_case_letter_runs(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Characters that are not letters are kept as they are and also break a
    run, so ``men's clothing`` gives ``Men'S Clothing`` and ``4k tvs`` gives
    ``4K Tvs``. NULL stays NULL.
    """
    runs = F.regexp_extract_all(col, F.lit(_LETTER_OR_OTHER_RUN), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name (NULL-propagating, like SQL ``||``)."""
    return F.concat(first, F.lit(" "), last)
