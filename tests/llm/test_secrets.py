"""Test secret patterns against Python's re and the randomness model on held-out strings. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nestlake.llm import queries
from nestlake.llm.randomness import fit_randomness, generate_labelled_samples
from tests.helpers import row_multiset, executed_plan, make_df
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zx9Kp2Vw8Rt4Ym6Bn1Lc3J"


@pytest.fixture(scope="module")
def scanner(spark):
    return queries.train_secret_scanner(
        documents(spark, [(i, prose(200, seed=i)) for i in range(100)])
    )


def find_pattern_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_pattern_spans_match_brute_force(spark, scanner, odd_docs):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    parts += ["AKIA", "X" * 8, "0a1b2c3d4e5f"] * 2
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        "AKIA" + "X" * 15,
        "a" * 23,
        "é token=abcdef " * 20_000,
    ]
    extra_rows = list(enumerate(texts, 100))

    rows = scanner.find(
        odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    ).collect()

    pattern_spans = [
        (row.doc_id, [span for span in row.spans if span.kind != "random"])
        for row in rows
    ]
    assert row_multiset(pattern_spans) == row_multiset(
        [
            (doc_id, find_pattern_spans(text))
            for doc_id, text in EDGE_CASE_DOCS + extra_rows
        ]
    )
    assert {span.kind for _, spans in pattern_spans for span in spans} == set(PATTERNS)


def test_flags_held_out_keys_but_not_real_identifiers(spark, scanner):
    rng = random.Random(0)
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    alphabets = [lower + upper + string.digits, upper + "234567", lower + "0123"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(500)
    ]
    identifiers = {
        name
        for obj in (F, spark, spark.range(0), spark.sparkContext)
        for name in dir(obj)
        if len(name) >= 16
    }
    identifiers |= {
        "4915100405443890",
        "2025-06-03/quarterly-report-final",
        "Donaudampfschifffahrt",
        "XMLHttpRequestUpload",
    }

    def flagged_fraction(values):
        return scanner.find(documents(spark, enumerate(values))).filter(
            "size(spans) > 0"
        ).count() / len(values)

    assert flagged_fraction(keys) > 0.97
    assert flagged_fraction(identifiers) < 0.01 and len(identifiers) > 100


def test_model_scores_reflect_training_labels(spark):
    rows = [("ab" * 20, True), ("cd" * 20, False)] * 50 + [
        (None, True),
        ("cd" * 900, None),
        ("", False),
    ]
    model = fit_randomness(make_df(spark, "value string, is_random boolean", rows))
    scores = (
        spark.range(1)
        .select(*[model.score(lit(value)) for value in ("abab", "cdcd", "é😀", "")])
        .first()
    )
    assert scores[0] > 5 and scores[1] < -5 and scores[2:] == (0, 0)


def test_training_samples_are_capped_per_label(odd_docs):
    counts = dict(
        generate_labelled_samples(odd_docs, per_label=2000)
        .groupBy("is_random")
        .count()
        .collect()
    )
    assert counts == {True: 2000, False: 2000}


def test_redaction_replaces_only_secrets(spark, scanner):
    cases = {
        f'😀 token = "{"0a1b" * 10}", and {RANDOM_KEY}.': '😀 token = "[REDACTED]", and [REDACTED].',
        f"{'f' * 24}AKIA{'X' * 16}": "[REDACTED]",
        f"passwd:ab.{'f' * 24}.{RANDOM_KEY}.end and token=short": "passwd:[REDACTED] and token=short",
    }
    redacted = scanner.redact(documents(spark, enumerate(cases)))
    assert [row.text for row in sorted(redacted.collect())] == list(cases.values())


def test_redacts_long_text_with_many_secrets_at_varying_distances(spark, scanner):
    rng = random.Random(0)
    gaps = [
        " " + "".join(rng.choices("é😀\n\r .", k=rng.choice([0, 3, 231, 700])))
        for _ in range(20_000)
    ]
    texts = [["", *gaps, ""], [" " * 232, ""], [" " * 256, "."]]

    redacted = scanner.redact(
        documents(spark, [(i, ("f" * 24).join(parts)) for i, parts in enumerate(texts)])
    )

    assert [row.text.split("[REDACTED]") for row in sorted(redacted.collect())] == texts


def test_clean_and_edge_case_rows_are_unchanged(scanner, odd_docs, no_docs):
    prose_only = odd_docs.filter(~col("doc_id").eqNullSafe(-8))
    assert row_multiset(scanner.redact(prose_only)) == row_multiset(prose_only)
    assert queries.train_secret_scanner(no_docs).find(no_docs).count() == 0


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, tables):
    expected = []
    for doc in spark.read.parquet(f"{tables}/documents.parquet").collect():
        spans = find_pattern_spans(doc.text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *[sum(span[2] == kind for span in spans) for kind in PATTERNS],
                digest,
            )
        )

    result = queries.markov_secret_scan(spark, tables)

    assert row_multiset(result.drop("spans")) == row_multiset(expected)
    assert not re.findall("Python|Arrow|RDD|Exchange", executed_plan(result))
