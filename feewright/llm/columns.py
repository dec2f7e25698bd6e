"""Column expressions that several operators share."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: dict[str, Column], how: str
) -> DataFrame:
    """Null-safe join on `join_keys` (`right` column name to `left` expression), dropping the right-side keys."""
    right_keys = [right[name] for name in join_keys]
    condition = reduce(
        Column.__and__,
        (lhs.eqNullSafe(rhs) for lhs, rhs in zip(join_keys.values(), right_keys)),
    )
    joined_df = left.join(right, condition, how)
    return joined_df if how in ("semi", "anti") else joined_df.drop(*right_keys)
