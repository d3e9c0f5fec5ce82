"""Small test corpora and simple reference implementations. All texts are synthetic."""

import os
import random
import re
import struct
import zlib
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

SYLLABLES = {
    "aa": "ka ri mo tu ne sa lo pi han wer dom fli gus bet".split(),
    "bb": "sch ung ein ber keit zu ä ö ß ge ver lich pf".split(),
    "cc": "ция про ст ово не ка ый ра ли чно же".split(),
}

# Edge cases: null and empty values, whitespace, Unicode, special tokens and repeated lines.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "One two",
    "  leading  and \n\n trailing \t ",
    "don't we'll I'M 'tis ''s !!!'s a.'s x'",
    "no\xa0break \u2003 wide\u3000 \x85 spaces\u2028 here \x1c \x1f é \u1680 b",
    "e\u0301 \u0301a \u1112\u1161\u11ab İstanbul ΟΔΟΣ ǅ ﬁ",
    "日本語のテキスト 😀👍🏽 🇩🇪 \U00020000",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00byte \ufffd \ufeff 12345 ½ ² ٣",
    "#*$%&|<> a#b\nsame line\nsame line\n\n\nsame line\r\n",
]


def prose(seed, words=80, lang="aa", line_words=20):
    rng = random.Random(f"{seed} {lang}")
    word_list = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(word_list[i : i + line_words]).capitalize() + "."
        for i in range(0, words, line_words)
    )


def doc(doc_id, text, lang=None, source=None):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from `doc` rows or plain texts. Plain texts use their index as `doc_id`."""
    rows = [row if isinstance(row, dict) else doc(n, row) for n, row in enumerate(rows)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_cols = [
        "key",
        "row",
        "record",
        "found",
        "place",
        "removed",
        "count",
        "_salt",
        "_0",
        "_row",
        "odd.name",
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, *internal_cols))
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_roots(num_nodes, edges):
    """Return the smallest node in the connected component of each node from 0 to `num_nodes` - 1.

    Propagates the minimum label along the edges until convergence.
    """
    roots = list(range(num_nodes))
    while pending_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in pending_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@cache
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def reference_token_ids(vocabulary, text):
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
