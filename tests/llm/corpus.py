"""Small synthetic corpora and reference implementations of the operators under test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from shopsift.llm.texts import TextBatch

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' own columns, plus two that need quoting in expressions.
CLASHING_COLUMNS = [
    *"row id other bucket size count digest key keep_id kept group_size place score label verdict draw".split(),
    *"domain epoch leaf identity owner copies sketch component payload date original token_ids _key _salt".split(),
    "a.b",
    "with space",
]


def generate_prose(seed, num_words=60, letters="abcdefghijklmnop"):
    """Generate deterministic text of random words, with eight words per sentence."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def documents(spark, rows, num_partitions=3):
    """Create a ``(doc_id, text, lang, source)`` DataFrame. Rows may omit trailing columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}!' AS `{name}`" for name in CLASHING_COLUMNS))


def make_text_batch(*texts):
    return TextBatch.of(
        pa.array(
            [text.encode() if isinstance(text, str) else text for text in texts],
            pa.binary(),
        )
    )


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_span_dedup(rows, window_size=50):
    """Return ``(doc_id, bytes, spans, kept)`` for each row, finding duplicate spans by indexing every byte window."""
    rows = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[start : start + window_size], rank)
    result = []
    for doc_id, rank, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows):
    """Compute the expected near-duplicate components from exact pairwise Jaccard similarity."""
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, (doc_shingles, (doc_id, _)) in enumerate(zip(shingle_sets, rows)):
        for shingle in doc_shingles if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    overlaps = Counter()
    for row_indices, shingle_count in Counter(
        map(tuple, inverted_index.values())
    ).items():
        overlaps.update(dict.fromkeys(combinations(row_indices, 2), shingle_count))
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for (left, right), overlap in overlaps.items():
        min_root, max_root = sorted(
            (find_root(rows[left][0]), find_root(rows[right][0]))
        )
        if min_root != max_root and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            parents[max_root] = min_root
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": find_root(doc_id),
            "kept": find_root(doc_id) == doc_id,
        }
        for doc_shingles, (doc_id, _) in zip(shingle_sets, rows)
    ]
