"""Small synthetic corpora and shared helpers for the brute-force reference checks."""

import random

from tests.support import frame

# Empty and blank texts, non-ASCII scripts, a control character and text that looks like a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "word",
    "ÄÖÜ straße İ ΟΔΟΣ",
    "日本語 😀 e\u0301\xa0x",
]
EDGE_CASE_TEXTS += ["a\x00b", "<|endoftext|> x"]

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "row part record length start spans score cut digest label signature ids node".split()


def prose(seed, words=120):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is for with".split())
        syllables = "an ber co da el fi gu ha is jo ka lem mo né or pu".split()
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    return frame(spark, "doc_id long, text string", *rows).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'{name}!' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def components(num_nodes, edges):
    """Return the connected component of each node as a set, in a list indexed by node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node
