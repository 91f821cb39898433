"""Small test corpora. All texts, languages and personal data in them are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import create_literal_df

SYLLABLES = {
    "nor": "sk tor vin dal hei mun ø gar lin bek".split(),
    "sud": "la ri mo zza ti è pel cor ni va".split(),
    "ost": "ко ли на ст ов ра ми де пу ж".split(),
}

LONG_TEXT_WORDS = 60_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "12 345 --- 6",
    "a a a a a a",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "İstanbul ΣΊΣΥΦΟΣ é ́ no break em space next\x85line unit\x1fseparator",
    "🙂 emoji🙂🙂 語彙 <|endoftext|> it's \x00 #*$%&|<>",
    "x" * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def prose(rng: random.Random, n_words: int, language: str = "nor") -> str:
    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 2, 3])))

    return "".join(
        make_word() + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        for _ in range(n_words)
    ).strip()


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of `text` with random word substitutions, deletions or insertions."""
    tokens = words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        new_token = f"edit{rng.randrange(10**6)}"
        tokens[index : index + 1] = rng.choice(
            [[new_token], [], [tokens[index], new_token]]
        )
    return " ".join(tokens)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol spam, all caps, a pipe-separated menu or repeated words."""
    tokens = words(prose(rng, n_words))
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in tokens),
            " ".join(word.upper() + "!!" for word in tokens),
            " | ".join(word * 2 for word in tokens),
            " ".join(word for word in tokens[:2] for _ in range(n_words)),
        ]
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {id_: min(members) for id_, members in components.items()}


# Column names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = [
    *"id size score kept votes n_words document target copies component_id".split(),
    *"weight rank row ids_a groups findings plain _slice _0 a.b".split(),
]


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with nulls in every column, empty and very long texts, duplicate rows and colliding columns."""
    rng = random.Random(3)
    languages = rng.choices(list(SYLLABLES), k=40)
    texts = [prose(rng, 80, language) for language in languages]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(rng, LONG_TEXT_WORDS),
        texts[0],
        texts[1] + " more",
        junk(rng, 80),
    ]
    texts.append(prose(rng, 80) + " Write to kari.berg@example.org soon.")
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": languages[n] if n < 40 else None,
            "source": ["a", "b", None][n % 3],
        }
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[2],
        docs[2],
        {"doc_id": None, "text": prose(rng, 80), "lang": "nor", "source": "a"},
    ]
    docs = [
        doc | {"n_chars": None if doc["text"] is None else len(doc["text"])}
        for doc in docs
    ]
    labels = [
        {"doc_id": n, "quality": [1, 1, 0, None][n % 4], "toxic": 0}
        for n in (*range(60), 1, 1)
    ]
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [],
        None,
        [1.0, 2.0, 3.0],
    ]
    embeddings = [
        {"vec_id": n, "embedding": vector, "label": 1}
        for n, vector in enumerate(vectors)
    ]
    embeddings += [
        embeddings[0],
        {"vec_id": None, "embedding": [1.0, 2.0], "label": None},
    ]
    tables = {
        "documents": docs,
        "labels": [*labels, {"doc_id": None, "quality": 1}],
        "embeddings": embeddings,
    }
    tables["benchmark"] = [
        {"item_id": n, "text": text}
        for n, text in enumerate([None, "", texts[3], texts[3]])
    ]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, "extra")
    return {
        name: pa.Table.from_pylist([row | extra_columns for row in rows])
        for name, rows in tables.items()
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
