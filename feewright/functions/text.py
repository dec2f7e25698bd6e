"""Column expressions for text normalisation and file names."""

import datetime as dt
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feewright.conventions import PART_MARKER, STATEMENT_PREFIX

# Percent-escapes of the characters that are unsafe in file names: % / \ DEL and the ASCII control characters.
_UNSAFE_ESCAPES = "%(25|2F|5C|7F|[01][0-9A-F])"
_PART_SUFFIX_PATTERN = rf"\Q{PART_MARKER}\E(\d+)(?=\.\w+\z)"


def is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def strip_accents(text: Column) -> Column:
    """Apply NFKD normalisation to `text` and remove combining marks.

    Spark has no Unicode normalisation, so this uses a Python UDF that processes each distinct value once per batch.
    Filter the rows first to limit the cost.
    """

    def strip(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        decomposed = (
            unicodedata.normalize("NFKD", value)
            for value in encoded.dictionary.to_pylist()
        )
        unaccented = [
            "".join(c for c in value if unicodedata.category(c)[0] != "M")
            for value in decomposed
        ]
        return pa.array(unaccented, values.type).take(encoded.indices)

    return F.arrow_udf(strip, StringType())(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def escape_file_name(text: Column) -> Column:
    """Percent-encode characters that are unsafe in file names. Distinct inputs never collide."""
    # URL-encode the text and double-encode the unsafe escapes, so decoding restores only the safe characters.
    return F.url_decode(F.regexp_replace(F.url_encode(text), _UNSAFE_ESCAPES, "%25$1"))


def statement_file_name(payee: Column, run_date: dt.date) -> Column:
    return F.concat(
        F.lit(STATEMENT_PREFIX),
        escape_file_name(payee),
        F.lit(f"_{run_date.isoformat()}.xlsx"),
    )


def parse_statement_payee(file_name: Column) -> Column:
    """Extract the payee from a `statement_file_name`."""
    encoded = F.regexp_extract(
        file_name, rf"(?s)\A{STATEMENT_PREFIX}(.*)_[\d-]+\.xlsx\z", 1
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def part_file_name(file_name: Column, part_index: Column) -> Column:
    """Build the file name for a document part: `a.xlsx` for part 0, then `a.parte2.xlsx` and so on."""
    replacement = F.concat(
        F.lit(PART_MARKER), (part_index + 1).cast("string"), F.lit("$0")
    )
    return F.when(part_index == 0, file_name).otherwise(
        F.regexp_replace(file_name, F.lit(r"\.\w+\z"), replacement)
    )


def strip_part_suffix(file_name: Column) -> Column:
    """Remove the part suffix from a `part_file_name`."""
    return F.regexp_replace(file_name, _PART_SUFFIX_PATTERN, "")


def parse_part_index(file_name: Column) -> Column:
    """Extract the zero-based part index from a `part_file_name`."""
    return F.coalesce(
        F.nullif(F.regexp_extract(file_name, _PART_SUFFIX_PATTERN, 1), F.lit("")).cast(
            "long"
        )
        - 1,
        F.lit(0),
    )
