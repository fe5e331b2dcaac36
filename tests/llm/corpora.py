"""Small test corpora. All text is synthetic, including the abusive examples."""

import random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "count",
    "cut",
    "first",
    "identity",
    "serial",
    "token",
    "_rank",
    "_segment",
    "a.b c",
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def create_partitioned_df(
    spark: SparkSession, rows: list, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows`` with multiple partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words of two or three syllables, so repeated n-grams are unlikely."""
    syllables = [consonant + vowel for consonant in "bdgklmnrv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((2, 3)))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build a corpus of typical documents, duplicates, shared passages and edge-case rows."""
    rng = random.Random(7)
    passage = generate_random_text(rng, 70)
    original = generate_random_text(rng, 1500)
    texts = [
        *(generate_random_text(rng, rng.randint(1, 300)) for _ in range(60)),
        *(
            f"{generate_random_text(rng, rng.randint(0, 40))}\n{passage}\t{generate_random_text(rng, rng.randint(0, 40))}"
            for _ in range(12)
        ),
        *[original] * 3,
        original.upper(),
        f"{original} more",
        original.replace(" ", " \r\n\x0b\x0c"),
        None,
        None,
        "",
        " \n\t ",
        "one",
        "Two words",
        "ÉTÉ été İ ß 字字 😀 \u0085x y \x1c \x00 <|endoftext|> it's 1,000 #*$%&|<>",
        "again " * 200,
        "again " * 60,
        "a b c\nsame line\n \nsame line\n \nsame line\r\na b c d",
        generate_random_text(rng, 70_000),
        "x" * 20_000,
    ]
    rng.shuffle(texts)
    sources = ("web", "web", "books", "Zines", "écrits", "", None)
    languages = ("en", "de", None)
    documents = [
        Document(3 * i - 20, text, rng.choice(languages), rng.choice(sources))
        for i, text in enumerate(texts)
    ]
    duplicate_doc = Document(2**40, generate_random_text(rng, 80))
    shared_id_text = generate_random_text(rng, 60)
    return [
        *documents,
        duplicate_doc,
        duplicate_doc,
        Document(2**41, shared_id_text),
        Document(2**41, f"{shared_id_text} {passage}"),
        Document(None, passage),
        Document(None, generate_random_text(rng, 55)),
        Document(None, None, None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
