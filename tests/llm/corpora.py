"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa

MAX_INT64 = 2**63 - 1
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "é",
    "bor",
    "ni",
    "qua",
    "vel",
    "dü",
    "os",
    "pi",
    "ga",
    "wen",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    *(
        "finding",
        "finding_",
        "finding_key",
        "FINDING__",
        "document",
        "rank",
        "chunk",
        "nth",
        "place",
        "digest",
    ),
    *(
        "fingerprint",
        "component",
        "label",
        "count",
        "score",
        "toxicity",
        "kept",
        "hashes",
        "detections",
        "item_id",
    ),
    *("n_chunks_removed", "host", "features", "length", "segments", "a.b"),
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def generate_lines(seed, n_lines):
    return [generate_text(f"{seed}/{line_number}", 6) for line_number in range(n_lines)]


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, duplicates, shared and extreme ids, and long and unusual texts."""
    passage = "\n".join(generate_lines("odd", 12))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\x0b"),
        (None, None),
        (None, passage),
        (None, generate_text("unnumbered", 40)),
        (4, passage),
        (4, passage),
        (4, f"{generate_text('same id', 9)}\n{passage}"),
        (5, passage),
        (-(2**63) + 1, "One"),
        (2**63 - 2, "one\n"),
        (6, "Two WORDS"),
        (7, "É é İ 漢字 🙂\x00   <|endoftext|>  a  \n b 　 c's"),
        (8, "a" * 3000),
        (9, "a" * 70 + " " + "ab" * 500),
        (10, "same\n" * 300),
        (11, "\n".join(generate_lines("long", 5000)) + "\n" + passage),
    ]


def create_df(spark, rows, schema=(("doc_id", pa.int64()), ("text", pa.string()))):
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_labels_df(spark, rows, label_column):
    return create_df(spark, rows, [("doc_id", pa.int64()), (label_column, pa.int32())])


def create_benchmark_df(spark, rows):
    return create_df(spark, rows).toDF("item_id", "text")


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) into a Counter of rows for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def rank(doc_id):
    return MAX_INT64 if doc_id is None else doc_id
