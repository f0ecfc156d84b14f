"""Synthetic test corpora and single-machine reference implementations."""

import random

import pyarrow as pa

from tests.support import collect_sorted_rows

_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "text": pa.utf8(),
    "lang": pa.utf8(),
    "source": pa.utf8(),
    "n_chars": pa.int64(),
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["th", "er", "an", "ing", "ou", "sh", "ble", "wh", "ea", "nd"],
    "bb": ["sch", "ung", "keit", "ü", "pf", "ei", "tz", "ge", "ß", "ach"],
    "cc": ["ción", "ñ", "os", "ll", "ue", "ado", "rr", "í", "ja", "co"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 + 34",
    "\0",
    "é" * 70,
    "a▁b <|endoftext|> 🙂 ΟΔΟΣ",
    "spam " * 3000,
]


def generate_text(seed, n_words=80, lang="aa"):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from texts, using their index as the id, or from ``(doc_id, text, ...)`` tuples."""
    records = [
        dict(zip(_DOCUMENT_FIELDS, row if isinstance(row, tuple) else (i, row)))
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(_DOCUMENT_FIELDS))
    ).repartition(partitions)


def create_embeddings_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(vec_id, embedding)`` or ``(vec_id, embedding, label)`` tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_extra_columns(df, *names):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_sorted_rows(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
