"""Brazilian tax ids: 11 digits for a person (CPF) and 14 for a company (CNPJ)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERSON_DIGITS = 11
COMPANY_DIGITS = 14


def clean_tax_id(text: Column, length: int) -> Column:
    """Strip non-digits and restore leading zeros. Return null if the id is too long or a placeholder like 111...1."""
    digits = F.regexp_replace(text, r"\D", "")
    padded = F.lpad(digits, length, "0")
    return F.when((F.length(digits) <= length) & ~padded.rlike(r"\A(\d)\1*\z"), padded)


def clean_person_tax_id() -> Column:
    return clean_tax_id(F.col("person_tax_id"), PERSON_DIGITS)


def clean_company_tax_id() -> Column:
    return clean_tax_id(F.col("company_tax_id"), COMPANY_DIGITS)


def compute_check_digits(tax_id: Column) -> Column:
    """Compute the two expected modulo-11 check digits of a cleaned tax id."""
    length = F.length(tax_id)
    # Weights start at 2 and increase from right to left. CNPJ weights wrap around after 9.
    cycle_length = F.when(length == COMPANY_DIGITS, 8).otherwise(length)
    reversed_digits = F.reverse(F.slice(F.split(tax_id, ""), 1, length - 2)).cast(
        "array<int>"
    )

    def compute_next_digit(digits: Column) -> Column:
        weighted = F.transform(
            digits, lambda digit, index: digit * (index % cycle_length + 2)
        )
        return F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, x: acc + x,
            lambda total: F.pmod(-total, F.lit(11)) % 10,
        )

    first_digit = compute_next_digit(reversed_digits)
    second_digit = compute_next_digit(F.concat(F.array(first_digit), reversed_digits))
    return F.concat(first_digit.cast("string"), second_digit.cast("string"))
