"""Test data helpers for the text operators. All text is synthetic."""

import random

import pyarrow as pa

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id row key hash digest text_hash first start length offset seed uses score kept n_words spans fingerprint"
    " component_id coverage item_id leaking host path rule verdict address turns texts n_turns prompt _q"
).split()


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from `rows`, adding any CONFLICTING_COLUMNS not already in the schema."""
    names = [field.split()[0] for field in schema.split(",")]
    types = [
        pa.string() if field.endswith("string") else pa.int64()
        for field in schema.split(",")
    ]
    table = pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(zip(names, types))
    )
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS if name not in names)
    )


def generate_text(seed, num_words):
    """Generate deterministic text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        syllables = (
            rng.choice("bdfgklmnprst") + rng.choice("aeiouéü")
            for _ in range(rng.randint(2, 3))
        )
        return "".join(syllables) + rng.choice([""] * 8 + [",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows():
    """Return rows covering nulls in each column, blank and very long texts, a duplicate, and one ID with two texts."""
    duplicate_row = (-5, generate_text("repeated", 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generate_text("long", 70_000)),
        duplicate_row,
        duplicate_row,
        (-6, generate_text("one", 60)),
        (-6, generate_text("other", 60)),
        (-7, "😀 ÀÉ İß\u00a0x\u2003y \x00\x1c\x85 z\n\n😀"),
        (-8, "x" * 100_000),
        (None, generate_text("no id", 60)),
        (None, None),
    ]
