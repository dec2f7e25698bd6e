"""Reversible encoding of multiple string columns as a composite grouping key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(columns: Sequence[str]) -> Column:
    """Concatenate non-null string columns with `|`, escaping `|` and `%` in the values to prevent key collisions."""
    return F.concat_ws(
        "|",
        *(
            F.expr(f"replace(replace({name}, '%', '%25'), '|', '%7C')")
            for name in columns
        ),
    )


def split_composite_key(key_col: str, columns: Sequence[str]) -> list[Column]:
    """Split the `composite_key` in `key_col` back into its original `columns`."""

    def extract_field(position: int) -> Column:
        escaped = (
            f"substring_index(substring_index({key_col}, '|', {position}), '|', -1)"
        )
        return F.expr(f"replace(replace({escaped}, '%7C', '|'), '%25', '%')")

    return [
        extract_field(position).alias(name) for position, name in enumerate(columns, 1)
    ]
