"""Distinguish random strings from identifiers with two character-level Markov chains, using only Spark built-ins."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    least,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from nestlake.functions.arrays import bind_once, array_literal

# Characters used in keys and identifiers, by class. Rare bigrams are smoothed with class-level transition counts.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

SAMPLES_PER_LABEL = 20_000

# Common words in code identifiers, config keys and URL paths.
IDENTIFIER_WORDS = """
    abstract access account action adapter address admin analytics application archive array async attribute auth backup
    binary block body buffer builder button cache callback category change channel check child class client column com
    command component config connection content context controller copy count create current custom data database
    default delete dependency description development device directory display document download dynamic element empty
    engine entry environment error event example exception execute export factory field file filter find first format
    framework from function get global group handler header helper history html http image impl import index info
    initialize input instance interface item java job json key label language last layout length level library link list
    load local lock logger manager map max message method min model module name network next node null number object
    offset open option order output package page parse path policy pool process product project property provider proxy
    public query queue read record request resource response result retry row schema search security server service
    session set settings size source src start state status stream string support system table task test text thread
    timeout type update upload url user util validate value version view web window with work write zone
""".split()

# Pseudo-count and minimum interpolation weight of the class-level prior. The minimum applies at any sample size,
# since the samples can't cover every language.
_CLASS_PAIRS, _CLASS_SHARE = 100, 0.1
_PHRASES_PER_DOCUMENT = 40
_PHRASE = r"(?<![\pL\pN])[a-z]{1,24}(?: [a-z]{1,24}){2}(?![\pL\pN])"
_NUM_ASCII_CODES = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratios of random to non-random transition probabilities, one per ASCII bigram."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in nats, positive if likely random. Unknown characters score 0."""
        table = array_literal(self.log_ratios, "double")

        def sum_log_ratios(codes: Column) -> Column:
            bigrams = transform(
                codes,
                lambda code, i: coalesce(get(codes, i - 1), lit(0)) * _NUM_ASCII_CODES
                + code,
            )
            return aggregate(bigrams, lit(0.0), lambda acc, bigram: acc + table[bigram])

        return bind_once(
            transform(
                split(value, ""),
                lambda char: least(F.ascii(char), lit(_NUM_ASCII_CODES - 1)),
            ),
            sum_log_ratios,
        )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on rows of ``value`` and ``is_random``. Rows containing a null are ignored.

    Bigrams are counted in Spark; only one count per label and alphabet bigram is collected to the driver.
    """
    bigrams = explode(
        regexp_extract_all("value", lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
    ).alias("pair")
    counts = (
        samples.select(col("is_random").cast("boolean"), bigrams)
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    p_random, p_identifier = (
        _transition_probabilities(
            {bigram: n for is_random, bigram, n in counts if is_random is label}
        )
        for label in (True, False)
    )
    log_ratios = [0.0] * _NUM_ASCII_CODES**2
    for first, second in p_random:
        log_ratios[ord(first) * _NUM_ASCII_CODES + ord(second)] = round(
            log(p_random[first + second] / p_identifier[first + second]), 3
        )
    return RandomnessModel(tuple(log_ratios))


def generate_labelled_samples(
    docs: DataFrame, per_label: int = SAMPLES_PER_LABEL, seed: int = 0
) -> DataFrame:
    """Generate up to ``per_label`` synthetic training rows per label, for a corpus with no labelled secrets.

    Negative samples are three-word identifiers in common naming conventions. Half use words sampled from the documents,
    so that the corpus's languages score as non-random, and half use :data:`IDENTIFIER_WORDS`. Positive samples are
    hash digests in encodings commonly used for keys.
    """
    spark = docs.sparkSession
    per_source = per_label // 2
    sample_bucket = pmod(
        xxhash64(lit(seed), "doc_id", "text"), lit(max(docs.count(), 1))
    )
    corpus_phrases = (
        docs.filter(sample_bucket <= per_source // _PHRASES_PER_DOCUMENT)
        .select(explode(regexp_extract_all("text", lit(_PHRASE), 0)).alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"))
        .limit(per_source)
    )
    words = array_literal(IDENTIFIER_WORDS, "string")
    sampled_words = [
        _choose_by_hash(words, col("id"), lit(seed), lit(position))
        for position in range(3)
    ]
    phrases = corpus_phrases.union(
        spark.range(per_source).select(concat_ws(" ", *sampled_words))
    )
    identifiers = phrases.select(
        _generate_identifier(col("phrase")).alias("value"),
        lit(False).alias("is_random"),
    )
    digests = spark.range(per_label).select(
        sha2(concat_ws(":", lit(seed), "id"), 256).alias("digest")
    )
    return identifiers.union(digests.select(_generate_secret(col("digest")), lit(True)))


def _generate_identifier(phrase: Column) -> Column:
    pascal_case = translate(initcap(phrase), " ", "")
    number = pmod(xxhash64(phrase), lit(3000)).cast("string")
    variants = array(
        pascal_case,
        concat(left(phrase, lit(1)), substr(pascal_case, lit(2))),
        concat(pascal_case, number),
        upper(translate(phrase, " ", "_")),
        *[translate(phrase, " ", separator) for separator in ("", "_", "-", "/")],
        translate(concat_ws(" ", number, phrase), " ", "-"),
        translate(concat_ws(" ", phrase, number, right(number, lit(2))), " ", "/"),
    )
    return _choose_by_hash(variants, phrase)


def _generate_secret(digest: Column) -> Column:
    hexadecimal = left(digest, lit(32))
    base64 = left(F.base64(unhex(digest)), lit(40))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    encodings = array(
        hexadecimal,
        upper(hexadecimal),
        base64,
        url_safe,
        base62,
        upper(base62),
        lower(base62),
    )
    return _choose_by_hash(encodings, digest)


def _choose_by_hash(choices: Column, *hash_keys: Column) -> Column:
    return bind_once(
        choices, lambda options: options[pmod(F.hash(*hash_keys), size(options))]
    )


def _transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Return smoothed character transition probabilities, keyed by bigram."""
    char_class = {char: chars for chars in CHARACTER_CLASSES for char in chars}
    class_counts = Counter(
        {
            (first, second): 1
            for first in CHARACTER_CLASSES
            for second in CHARACTER_CLASSES
        }
    )
    for (first, second), count in counts.items():
        class_counts[char_class[first], char_class[second]] += count
    probabilities = {}
    for first in ALPHABET:
        char_total = sum(counts.get(first + second, 0) for second in ALPHABET)
        class_total = sum(
            class_counts[char_class[first], chars] for chars in CHARACTER_CLASSES
        )
        for second in ALPHABET:
            prior = (
                class_counts[char_class[first], char_class[second]]
                / class_total
                / len(char_class[second])
            )
            posterior = (counts.get(first + second, 0) + _CLASS_PAIRS * prior) / (
                char_total + _CLASS_PAIRS
            )
            probabilities[first + second] = (
                1 - _CLASS_SHARE
            ) * posterior + _CLASS_SHARE * prior
    return probabilities
