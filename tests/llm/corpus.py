"""Small test corpora. All text is synthetic, including the malformed samples."""

import random
import re

import pyarrow.parquet as pq

from tallyhall.operators.reshaping import local_table

# Column names that operators add or use internally and that may also appear in the input.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "result",
    "score",
    "ids",
    "kept",
    "leader",
    "node",
    "length",
    "part",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces \n\n and\ttabs and　wide ones ",
    "ÉCOLE İstanbul ΣΟΦΟΣ Straße J̌ é, é. ×, it's IT'S 'tis 12,5.0",
    "日本語のテキスト。😀 \x00\x1c\x85 � ▁marked▁▁words",
    "<|endoftext|> or <|ENDOFTEXT|> and <s></s> <unk>",
    "x" * 3000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tu ve zo".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 60_000),
                generate_text(2, 40),
                generate_text(3, 700),
            ],
            -2,
        )
    )
    return [
        *rows,
        rows[-2],
        (rows[-1][0], generate_text(4, 30)),
        (None, generate_text(5, 20)),
    ]


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS), "map(1, 2) AS `a.b`"
    )


def documents(spark, rows, num_partitions=3):
    df = local_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return add_conflicting_columns(df)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_shingles(text, width=5):
    words = re.findall(rb"[^\t-\r ]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def get_min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def compute_components_brute_force(rows, width=5, threshold_percent=75):
    """Return each row's ``doc_id``, shingle count and component id using all-pairs comparison."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (intersection := left & right) and 100 * len(
                intersection
            ) >= threshold_percent * len(left | right):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    ids_by_component = {}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_component.setdefault(label, []).append(doc_id)
    return [
        (doc_id, len(shingles), get_min_id(ids_by_component[label]))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]
