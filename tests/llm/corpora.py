"""Small synthetic text corpora and edge-case rows that every operator must handle."""

from pathlib import Path
from random import Random

import duckdb

from tests.support import table

# Extra columns whose names collide with the operators' internal column names.
CONFLICTING_COLUMNS = [
    "doc",
    "row_key",
    "node",
    "size",
    "start",
    "key",
    "rate",
    "lines",
    "bytes",
    "dropped",
]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an he in ed ing tion ly wh sh".split(),
    "de": "sch ch ein ung keit ber ge ü ö tz pf en".split(),
    "es": "ción os as ado que ll rr ñ mente ie ue í".split(),
}


def generate_text(seed, num_words, language="en"):
    rng = Random(f"{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a multi-partition ``(doc_id, text, ...)`` DataFrame with conflicting extra columns."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        table(spark, DOCUMENTS_SCHEMA, rows)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def classes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()
