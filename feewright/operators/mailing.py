"""Pack statements into batches that are small enough to send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.operators.ordering import build_skew_splitter
from feewright.storage.workspace import pin

# Capacity of one batch, in the scaled units used for statement sizes.
_BATCH_LENGTH = 1_000_000


def assign_mail_batches(visits: DataFrame, max_rows: int = 500) -> DataFrame:
    """Assign each statement a `batch_id` such that no multi-statement batch exceeds `max_rows` visits.

    Approximates sequential bin packing with a single running total. Statements are sorted by descending size
    and assigned to the batch that contains their start offset. A statement of `n` rows is scaled as if the
    batch capacity were `max_rows + 1 - n`, which leaves room for the last, smallest statement to overflow.
    Batches are more than half full on average, and nearly full when statements are small.
    """
    sizes = pin(
        visits.filter(F.isnotnull("payee"))
        .groupBy("payee")
        .agg(F.count("*").alias("detail_rows"))
    )
    scaled_size_sql = (
        f"({_BATCH_LENGTH} * detail_rows - 1) DIV ({max_rows} + 1 - detail_rows) + 1"
    )
    scaled = sizes.selectExpr(
        "*",
        "-detail_rows AS smallness",
        f"IF(2 * detail_rows > {max_rows}, {_BATCH_LENGTH}, {scaled_size_sql}) AS length",
    )
    offsets = build_skew_splitter(scaled, [], ["smallness", "payee"]).running_totals(
        scaled, end=F.col("length")
    )
    return offsets.selectExpr(
        "payee",
        "detail_rows",
        f"detail_rows > {max_rows} AS oversize",
        f"(end - length) DIV {_BATCH_LENGTH} + 1 AS batch_id",
    )
