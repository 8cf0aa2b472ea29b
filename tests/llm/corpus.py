"""Small test corpora. All words, addresses, numbers and corrupted texts are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.samples import make_df, write_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñu".split()
WORDS = [first + second for first in _SYLLABLES for second in ("", *_SYLLABLES)]

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\n", " \t\r\n\x0b\x0c", "one", "nul\0byte", "<|endoftext|>"),
    *("it's they'll we'RE ''ll 's", "a  b   c \n d\n\n e ", "no break   wide 　x"),
    *("漢字かな" * 40, "\U0001f3ac‍\U0001f680 é", "12 345,6 ٣٤ \x1c\x1f x"),
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "Position",
        "count",
        "turn",
        "draw",
        "number",
        "lines",
        "suspects",
        "good",
    ),
    *("fingerprint", "node", "id", "item", "c0", "size", "copies", "a.b`c"),
)


def generate_text(rng, num_words):
    """Generate a line of words sampled from a Zipf-like distribution."""
    return " ".join(
        rng.choices(WORDS, [1 / (rank + 8) for rank in range(len(WORDS))], k=num_words)
    )


def make_edge_case_documents():
    """Return rows with edge-case texts, null IDs, a duplicate row and an ID with two texts."""
    rows = list(enumerate(EDGE_CASE_TEXTS, 9000))
    return [*rows, (None, "no id"), (None, None), rows[8], (9005, "another text")]


def add_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row.asDict()[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def documents(spark, rows):
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def write_table(data_dir, name, rows, ddl):
    """Write tuples as a Parquet table in ``data_dir`` and return the directory path."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    write_parquet(records, schema, data_dir / f"{name}.parquet")
    return str(data_dir)


def label_connected_components(ids, has_edge):
    """Return each row's ID, degree and the minimum ID in its connected component."""
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    component_ids = {}
    for node in nodes:
        if node not in component_ids:
            visited, stack = {node}, [node]
            while stack:
                unvisited = set(neighbors[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            min_id = min({ids[member] for member in visited} - {None}, default=None)
            component_ids |= dict.fromkeys(visited, min_id)
    return [(ids[node], len(neighbors[node]), component_ids[node]) for node in nodes]
