"""Synthetic documents for the tests."""

import random
from functools import cache

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from nestlake.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import make_df

SYLLABLES = (
    "an be ca de en fo ge ha in jo ka le mi no or pa qu re st ti un ve wa é ü".split()
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = """
    key row seed position context fingerprint component component_id measures kept reason scanned findings labels spans
    start length offset pool draw tie part rank lane host path rule verdict address wrapper targets value a.b
""".split()


def prose(num_words, seed=0):
    """Generate ``num_words`` words of multiline text that looks and compresses roughly like natural language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


def make_padded_prose(num_words, seed):
    """Generate prose that has padding after every word but still passes the general compression thresholds."""
    return " ".join(f"{word}#######" for word in prose(num_words, seed).split())


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (
        5,
        "It's  İSTANBUL\xa0é e\u0301. 2×3, 😀\u2028 \x00\x1c ΟΔΟΣ <|endoftext|> 漢字 \n\n end ",
    ),
    (6, prose(80, seed=1)),
    (6, prose(80, seed=1)),
    (6, prose(70, seed=2)),
    (7, prose(80, seed=1)),
    (None, prose(90, seed=3)),
    (None, None),
    (-8, "x" * 30_000),
    (2**62, prose(60_000, seed=4)),
]


def documents(spark, rows):
    """Create a DataFrame of documents from (id, text) pairs."""
    return make_df(spark, "doc_id bigint, text string", list(rows))


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(name, text, eos_token_id):
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def unpack_ids(packed_ids):
    """Decode a buffer of little-endian unsigned 32-bit integers into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}
