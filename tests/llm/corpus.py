"""Small test corpora. All texts are synthetic, including the deliberate edge cases."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.queries import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "ends in spaces  ",
    "b starts the next",
    "It's they're I'LL 'S  x's's",
    "two  spaces,   three;\n\n\nlines \n and\r\nCRLF.\nNext\tTab",
    "1234567 3.14 ½ ٣ x²",
    "ÄÖÜ ß İstanbul ΟΔΟΣ e\u0301 \u0301x Ёлка йод a=\u0338",
    "漢字かな 한글 \U0001f469\u200d\U0001f52c \U0010ffff \u0558a \U00011de0",
    "no\u00a0break \u00a0x \u3000 \u2028 \u0085 \x1c \x00 \ufeff",
    "a  <|endoftext|>  b<|startoftext|><|ENDOFTEXT|> <|endof",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ----------------- abababababab",
    " " * 3001 + "=" * 5000,
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el ir os um".split()
_COMMON_WORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und zu den von".split(),
}


def prose(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's stop words."""
    rng, words = Random(seed), []
    for position in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS[lang]) if rng.random() < 0.3 else synthetic_word
        words.append({0: word.title(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | dict | None]
) -> DataFrame:
    """Create documents with IDs starting at 0. Each item is a text value or a dict of column overrides."""
    overrides = [text if isinstance(text, dict) else {"text": text} for text in texts]
    rows = [
        {"doc_id": i, "lang": "en", "source": "s"} | row
        for i, row in enumerate(overrides)
    ]
    return create_table_df(spark, "documents", rows).coalesce(2)


def collect_ordered_column(df: DataFrame, column: str, by: str = "doc_id") -> list:
    return df.select(by, column).toArrow().sort_by(by)[column].to_pylist()
