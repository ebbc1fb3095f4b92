"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df, run_in_threads

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ne", "pil", "da"],
    "bb": ["schü", "berg", "ach", "ung", "pf", "zei", "öl", "tz", "krä", "ich"],
    "cc": ["ño", "ción", "que", "rr", "lla", "ía", "jos", "ue", "güe", "ez"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket cell copies copy count counts document first firsts fold group label length load
    lot n outcome part payload place rank repeat score set set_id size text_hash tile toxic verdict
""".split()


class TextGenerator(random.Random):
    """A seeded random text generator for three synthetic languages."""

    def words(self, count, lang="aa"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def sentence(self, lang="aa", max_words=14):
        return " ".join(self.words(self.randint(1, max_words), lang)).capitalize() + "."

    def prose(self, n_sentences, lang="aa"):
        return " ".join(self.sentence(lang) for _ in range(n_sentences))


def build_edge_case_texts():
    """Return tokenizer edge cases: unusual whitespace, scripts and marks, and very long words."""
    fragments = [
        *" \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000\u200b\u0301\ufeff\ufffd.,!?'\"<|>0123",
        *[
            "  ",
            "\n\n",
            "\r\n",
            " ",
            " ",
            "'s",
            "'LL",
            "the",
            "Word",
            "à",
            "İ",
            "ΟΔΟΣ",
            "ß",
            "ﬁ",
        ],
        *[
            "e\u0301",
            "漢字",
            "한",
            "👩‍🔬",
            "½",
            "<|endoftext|>",
            "<|startoftext|>",
            "<s>",
            "</w>",
        ],
    ]
    generator = TextGenerator(5)
    mixed_texts = [
        "".join(generator.choices(fragments, k=generator.randint(1, 25)))
        for _ in range(400)
    ]
    long_texts = [
        "a" * 30_001,
        "".join(generator.words(4000)),
        " " * 3000,
        generator.prose(2000, "bb"),
    ]
    return [
        None,
        "",
        " ",
        "x ",
        "<|ENDOFTEXT|>",
        "a ▁b",
        "<0x41>",
        *mixed_texts,
        *long_texts,
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, records):
    """Create a DataFrame from (id, text) or (id, text, lang, source), plus conflicting columns."""
    rows = [
        (*record, "aa", "web")[:4] if len(record) == 2 else record for record in records
    ]
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_concurrently(**df_builders):
    """Build and collect DataFrames concurrently; return a function that gets their rows by name."""
    futures = run_in_threads(
        lambda name: collect_dicts(df_builders[name]()), df_builders
    )
    return lambda name: futures[name].result()
