"""Small synthetic corpora for the tests."""

import random

import duckdb

# Null, empty, blank, non-alphabetic, control-character, non-ASCII, whitespace-free and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "123 ... 456",
    "\0\x1c\x85\xa0",
    "İß ΣΑΣ é \U0001f600 漢字",
    "x" * 70_000,
    " ".join(f"w{n % 5_000}" for n in range(250_000)),
]


def generate_prose(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ven", "dal"),
):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark, texts, **columns):
    """Build a ``(doc_id, text)`` DataFrame from texts or id-text pairs, adding ``columns`` from SQL expressions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in columns.items())
    )


def run_sql(data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).fetchall()
