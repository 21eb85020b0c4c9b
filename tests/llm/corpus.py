"""Small corpus tables for tests. All texts, URLs and toxic words in them are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ri mo tu sen lo pa ni vek da".split(),
    "bb": "schü ber ach ein öl zu wur geh ft ig".split(),
    "cc": "ше ло ва ни ко ру да ми тья по".split(),
}
TOXIC_WORDS = ["grobnak", "snarfwit", "dolthead", "blaggo"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "x",
    "Two words",
    "two words here \x1c\x00 \x85",
    "12345 67890 !!!",
    "ÀÉ İstanbul ǅ straße ﬁn 漢字かな 🙂👩‍👩‍👧 é",
    "<|endoftext|> <s> </s> <unk> <0x0A> ▁x it's   they'll\r\n",
    "a a a a",
    "same line\nsame line\n\n\nsame line\r\n  \n  ",
    " " * 300 + "a" * 700 + "=" * 500,
]
SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = [" "] * 17 + [", ", ". ", ".\n"]
    return "".join(
        (word.title() if rng.random() < 0.1 else word) + rng.choice(separators)
        for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> Path:
    """Write all four tables as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return corpus_dir


def write_synthetic_corpus(corpus_dir: Path) -> Path:
    rng = random.Random(7)
    items = [generate_text(rng, n) for n in (40, 30, 25, 13, 12, 5, 60, 20, 20, 20, 20)]
    items += [
        items[0],
        " ".join(items[1].split()[5:22]),
        " ".join(items[1].split()[7:11]),
        None,
        "?!",
    ]
    docs = [
        (generate_text(rng, rng.randint(5, 250), lang), lang)
        for lang in rng.choices(list(SYLLABLES), [3, 1, 1], k=400)
    ]
    docs += [(text, rng.choice(["aa", None])) for text in EDGE_CASE_TEXTS * 2] + [
        (generate_text(rng, 200_000), "aa")
    ]
    duplicate_text = generate_text(rng, 120)
    docs += [(duplicate_text, "aa")] * 60 + [
        (apply_random_edits(rng, duplicate_text, rng.randint(1, 9)), "aa")
        for _ in range(120)
    ]
    docs += [
        (text.replace(" ", "  ").replace("k", "K"), lang) for text, lang in docs[:10]
    ]
    docs += [
        (f"{generate_text(rng, n)} {item.upper()}! {generate_text(rng, 30)}", "aa")
        for item in items[:7]
        for n in (30, 1500)
    ]
    docs += [
        (f"Page {n} of  our site\n{generate_text(rng, 70)}\nALL rights reserved", "aa")
        for n in range(10, 50)
    ]
    toxic_flags = [
        bool(text) and index < 400 and rng.random() < 0.2
        for index, (text, _) in enumerate(docs)
    ]
    for index in (index for index, is_toxic in enumerate(toxic_flags) if is_toxic):
        text, lang = docs[index]
        docs[index] = (
            " ".join([text, *rng.choices(TOXIC_WORDS, k=2 + len(text) // 300)]),
            lang,
        )
    ids = rng.sample(range(-50, 5000), len(docs))
    sources = rng.choices(["big", "small", None], [3, 1, 1], k=len(docs))
    payloads = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        "y" * 1000,
        "a\r\n\r\nWARC/1.1\r\n" * 99,
        generate_text(rng, 300_000),
    ]
    payloads = (
        payloads * 2
        + ["z" * 2000] * 30
        + [f"<p>{generate_text(rng, 200)}</p>" for _ in range(20)]
    )
    urls = [
        None,
        "",
        "https://example.com/ä b?q=1#top",
        "no url\r\nWARC-Type: x",
        "http://[::1",
    ]
    return write_corpus(
        corpus_dir,
        documents=[
            (i, text, lang, source, text and len(text) or 0)
            for i, (text, lang), source in zip(ids, docs, sources)
        ],
        labels=[
            (i, 1, None if index % 50 == 0 else int(t))
            for index, (i, t) in enumerate(zip(ids, toxic_flags))
        ],
        benchmark=list(enumerate(items)),
        pages=[(i, rng.choice(urls), html) for i, html in zip(ids, payloads)],
    )


def read_rows(corpus_dir: Path, name: str) -> list[dict]:
    return pq.read_table(corpus_dir / f"{name}.parquet").to_pylist()


def read_texts_by_id(corpus_dir: Path) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame from the texts, with sequential doc_id values starting at 0."""
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(range(len(texts)), pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns (default: all non-key columns) keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *(columns or df.columns[1:])).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
