"""Small synthetic test corpora of generated words in artificial languages, including edge-case rows."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tieout.operators.frames import literal_table

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ly", "ed", "an"],
    "bb": ["sch", "ung", "ä", "ß", "keit", "er", "ge", "ei"],
    "cc": ["ção", "ñ", "os", "que", "ado", "an", "ía", "rr"],
    "dd": ["жи", "ло", "ст", "ов", "ка", "не", "при", "ть"],
}

# Synthetic texts that tend to break tokenization and case folding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "12 34 ... !",
    "one",
    "ONE",
    "a\x00b \x00 c\x1cd\x85e\xa0f\u2028g",
    "İstanbul ǅ Σίσυφος ÄRGER ärger ﬁ",
    "\u0301abc 😀 漢字かな ▁literal  marks <s> </s> <unk> <|endoftext|>",
    "carriage\r\nreturns\x0band\x0cfeeds ",
    "x" * 3_000,
    "ha " * 2_000,
]

# All column names that the operators add or use internally.
_CONFLICTING_COLUMNS = """anchor bucket block common_tokens component_id contaminated copies copy count digest document draw
    dropped_lines first_id hash has_letter holder home host item_ids keeper kept lang_pred leads line lines n_bytes
    n_dropped n_hit n_lines n_shingles n_tokens n_words node offset origin part path place prefix quota
    rare row rule salt salts score shard sketch source_size space spans target tied verdict weight"""


def generate_text(draw, num_words, lang="aa"):
    return " ".join(
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4)))
        for _ in range(num_words)
    )


def article(draw, lang="aa"):
    return "\n".join(
        generate_text(draw, draw.randint(8, 40), lang).capitalize() + "."
        for _ in range(draw.randint(1, 5))
    )


def junk(draw, lang="aa"):
    """Generate a low-quality document by corrupting an article in one of three ways."""
    text = article(draw, lang)
    return draw.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", "### "),
            f"{text.split()[0]} " * 60,
        ]
    )


def apply_random_edits(draw, text, num_edits):
    words = text.split(" ")
    for index in draw.sample(range(len(words)), num_edits):
        words[index] = f"edit{draw.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (with IDs starting at 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    """Add columns that collide with the operators' column names, plus an unhashable map and a dotted name."""
    conflicting_columns = {name: F.lit("mine") for name in _CONFLICTING_COLUMNS.split()}
    return df.withColumns(
        {
            **conflicting_columns,
            "tags": F.create_map(F.lit("k"), F.lit(1)),
            "odd.name": F.lit(7),
        }
    )


def run_concurrently(*actions):
    """Run actions concurrently, since Spark is mostly idle when processing small tables."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(lambda action: action(), actions))


def write_edge_case_tables(output_dir, empty=False):
    rng = random.Random(0)
    items = [
        (7, generate_text(rng, 30)),
        (10, generate_text(rng, 13)),
        (9, "Short, odd: item"),
        (None, generate_text(rng, 20)),
    ]
    items += [items[0], (100, items[0][1]), (11, None), (12, " ... ")]
    docs, labels = _generate_documents(rng, [text for _, text in items[:4]])
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": long,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": long,
            },
        ),
        "labels": (labels, {"doc_id": long, "quality": pa.int32()}),
        "benchmark": (items, {"item_id": long, "text": string}),
        "pages": (_generate_pages(), {"page_id": long, "url": string}),
        "embeddings": (
            _generate_embeddings(),
            {"vec_id": long, "embedding": pa.list_(pa.float32()), "label": pa.int32()},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [] if empty else [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            Path(output_dir, f"{name}.parquet"),
        )


def _generate_documents(draw, benchmark_texts):
    footer = generate_text(draw, 9)
    passage = generate_text(draw, 70)
    original = generate_text(draw, 200)
    rows, labels = [], [(None, 1), (3, None), (4, 0), (10**6, 1)]
    for doc_id in range(240):
        lang = draw.choice(list(SYLLABLES))
        is_high_quality = doc_id % 4 > 0
        suffixes = {
            1: f"\n{footer}",
            2: f"\n  {footer.upper()}\t",
            3: f" {passage}",
            5: f" {draw.choice(benchmark_texts)}",
        }
        rows.append(
            (
                doc_id,
                (article if is_high_quality else junk)(draw, lang)
                + suffixes.get(doc_id % 24, ""),
                lang,
            )
        )
        labels.append((doc_id, int(is_high_quality)))
    duplicates = [original] * 3 + [
        apply_random_edits(draw, original, num_edits)
        for num_edits in (1, 1, 2, 3, 4, 5, 9)
    ]
    rows += [
        (-i, text, "aa")
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *duplicates, generate_text(draw, 60_000)], 1
        )
    ]
    rows += [
        rows[1],
        rows[7],
        rows[7],
        (7, article(draw), None),
        (None, original, "aa"),
        (None, article(draw), None),
    ]
    rows += [(2**63 - 1, footer, None)]
    sources = ["hot"] * 4 + ["Zed", "ärm", "b", "", None]
    return [
        (*row, draw.choice(sources), row[1] and len(row[1]) or None) for row in rows
    ], labels


def _generate_pages():
    hosts = [
        "",
        *"example.org A.b.EXAMPLE.org notexample.org org .org x.com xcom x.com:80 É.net".split(),
    ]
    paths = [
        "",
        "/de/\n",
        *"/ /es /es/ /ES/ /en/1 /en/12?x /en/2#/es/ /fr/é ?/de/ /a://b.com/de/".split(),
    ]
    urls = [f"http://{host}{path}" for host in hosts for path in paths] + [
        None,
        "",
        "example.org/es/",
        "://",
    ]
    return [
        *enumerate(urls),
        (0, urls[3]),
        (0, urls[3]),
        (None, f"a://{'b.' * 5_000}com/de/{'c' * 50_000}"),
    ]


def _generate_embeddings():
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 20))
    vectors = [centroids[i % 12] + 0.13 * rng.standard_normal(20) for i in range(150)]
    base = centroids[0].tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [0.0] * 20,
        base,
        base,
        [3 * value for value in base],
        base[:19],
        base[:19],
    ]
    edge_cases += [
        [invalid, *base[1:]] for invalid in (None, float("nan"), float("inf"))
    ] * 2 + [[1.0], [2.0], [-1.0]]
    rows = [(i, vector.tolist(), i % 24 // 20) for i, vector in enumerate(vectors)]
    rows += [(-i, vector, 0) for i, vector in enumerate(edge_cases, 1)]
    return [
        *rows,
        rows[5],
        (900, base, None),
        (901, base, None),
        (None, base, 0),
        (None, base, 5),
    ]
