"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalised to remove obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.batches import make_text_udf, sanitise_text
from vanewatch.llm.steps import stored

# Seed lexicon of common English insults. Words that are often harmless have a lower weight.
INSULTS = {
    **dict.fromkeys(
        [
            "asshole*",
            "bastard*",
            "bitch*",
            "cretin*",
            "dumbass*",
            "fuck*",
            "idiot*",
            "imbecil*",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "jackass*",
            "kill yourself",
            "moron*",
            "piece of shit",
            "scum",
            "scumbag*",
            "stupid",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "clown",
            "disgusting",
            "dumb",
            "jerk",
            "loser*",
            "pathetic",
            "trash",
            "worthless",
        ],
        0.7,
    ),
}
# Allowlist of phrases in which those words are harmless.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "not stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Map Cyrillic and Greek homoglyphs to Latin letters. The confusable characters l, I and 1 all normalise to i.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")),
    **dict(zip("αβεικνορτυχωΖΗΜΝΥ", "abeikvoptuxwzhmny")),
    **dict(zip("lıłø", "iiio")),
}
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$", "oieastbgas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$][0-9@$]*")
_STEM_LENGTHS = (3, 10)
# Minimum occurrences of a term in toxic texts. Also caps how many occurrences a single text can contribute.
_MIN_OCCURRENCES = 3
_LEADING_SUPPORT_RATIO = 1 / 8


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that calls ``translate_char`` on a character's first lookup and caches the result."""

    def __init__(self, translate_char: Callable[[str], str]) -> None:
        self._rule = translate_char

    def __missing__(self, code_point: int) -> int | str:
        replacement = self._rule(chr(code_point))
        self[code_point] = ord(replacement) if len(replacement) == 1 else replacement
        return self[code_point]


def _normalise_character(character: str) -> str:
    """Case-fold, map homoglyphs to Latin, drop marks and format characters, and map other non-alphanumerics to spaces."""
    chars = "".join(
        _HOMOGLYPHS.get(char, char) for char in unicodedata.normalize("NFKC", character)
    ).casefold()
    visible = (
        char
        for char in chars
        if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
    )
    return "".join(
        _HOMOGLYPHS.get(char, char) if char.isalnum() else " " for char in visible
    )


def _strip_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _HOMOGLYPHS.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )


def fold(texts: Sequence[str]) -> list[str]:
    """Normalise each text to deobfuscated words joined by single spaces: ``1D10T!`` becomes ``idiot``."""
    translation_table = _LazyTranslationTable(_normalise_character)
    decoded = (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFC", text))
        for text in texts
    )
    return [" ".join(text.translate(translation_table).split()) for text in decoded]


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a leetspeak run adjacent to a letter, dropping symbols that end a word. Standalone numbers are kept."""
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TABLE)
    if run.string[max(run.start() - 1, 0) : run.start()].isalpha():
        return run[0].rstrip("@$").translate(_LEETSPEAK_TABLE)
    return run[0]


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, where a trailing ``*`` is a wildcard. Matches inside an exception are ignored.

    Accented terms require their accents, which distinguish words; unaccented terms also match accented variants.
    A text's density is its total match weight divided by its word count plus ``damping``, which keeps a single match
    in a short text from being overweighted. The score increases with density and reaches 0.5 at ``cut``.

    Null and empty texts score 0, and identical texts get the same score. Scoring runs in linear time without
    truncation. It is a column expression, so it needs no shuffle and ignores other columns.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    cut: float = 0.005
    damping: int = 100

    def score(self, text: str | Column) -> Column:
        """Return the toxicity score of a text, from 0 to 1."""
        return 1 - 1 / (1 + F.pow(self.density(text) / self.cut, 3))

    def density(self, text: str | Column) -> Column:
        """Return the total match weight divided by the word count plus ``damping``."""
        return make_text_udf(self._densities, "double")(sanitise_text(text))

    def hits(self, text: str | Column) -> Column:
        """Return the matched terms in order, keeping the highest-weighted term at each start position."""
        return make_text_udf(self._hit_lists, "array<string>")(sanitise_text(text))

    def _densities(self, texts: pa.Array) -> pa.Array:
        results = self._scan(texts)
        return pa.array(
            [
                sum(map(self.weights.get, hits)) / (n_words + self.damping)
                for hits, n_words in results
            ],
            "double",
        )

    def _hit_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array([hits for hits, _ in self._scan(texts)], pa.list_(pa.string()))

    def _scan(self, texts: pa.Array) -> Iterator[tuple[list[str], int]]:
        automaton = ahocorasick.Automaton()
        entries = [*sorted(self.weights, key=self.weights.get), *self.exceptions]
        for index, (entry, normalised) in enumerate(zip(entries, fold(entries))):
            if normalised:
                pattern = f" {normalised}" if entry.endswith("*") else f" {normalised} "
                automaton.add_word(
                    pattern,
                    (len(pattern), entry if index < len(self.weights) else None),
                )
        automaton.make_automaton()

        accent_table = _LazyTranslationTable(_strip_accents)
        for text in fold(texts.to_pylist()):
            hits, excluded_positions = {}, set()
            variants = (
                dict.fromkeys([text, text.translate(accent_table)])
                if len(automaton)
                else ()
            )
            for end, (length, term) in (
                match
                for variant in variants
                for match in automaton.iter(f" {variant} ")
            ):
                start = end + 1 - length
                if term is None:
                    excluded_positions.update(range(start, end))
                elif (
                    start not in hits or self.weights[term] > self.weights[hits[start]]
                ):
                    hits[start] = term
            yield [
                hits[start] for start in sorted(hits.keys() - excluded_positions)
            ], text.count(" ") + 1


def fit_lexicon(
    examples: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    text_column: str = "text",
    min_lift: float = 8.0,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a lexicon from rows with a ``label`` (1 = toxic) and tune its threshold. All counting is distributed.

    Candidates are words and stems at least ``min_lift`` times as frequent in toxic texts as in clean ones, limited
    to the top ``max_terms`` by support to bound the model size. They are then matched against the examples, counting
    each word towards its best candidate only, and must reach ``min_lift`` again. Terms that mostly co-occur with much
    better supported ones, such as rare words in a heavily duplicated text, are dropped as spurious correlations.

    Unlabelled rows are ignored. If either class is missing, ``seed_lexicon`` is returned unchanged.
    """
    normalise_udf = make_text_udf(
        lambda texts: pa.array(fold(texts.to_pylist()), pa.string()), "string"
    )
    train_df = stored(
        examples.filter("label IS NOT NULL").select(
            "label", normalise_udf(sanitise_text(text_column)).alias("text")
        )
    )
    doc_words = train_df.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    ).filter("word != ''")
    word_counts = stored(doc_words.groupBy("word").agg(*_label_counts()))
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return seed_lexicon

    lift = F.col("toxic") / (F.col("clean") + 1) * (total_clean / total_toxic)
    is_predictive = (F.col("toxic") >= _MIN_OCCURRENCES) & (lift >= min_lift)
    # Break ties in favour of whole words and longer stems, as a shorter stem with the same counts may overgeneralise.
    support = (
        F.col("toxic") * F.log(lift)
        + F.expr("length(term) + if(term LIKE '%*', 0, 2)") * 1e-6
    )
    candidates = (
        _count_words_and_stems(word_counts)
        .filter(is_predictive)
        .select("term", support.alias("support"))
    )
    support_by_term = dict(
        candidates.orderBy(F.desc("support"), "term").limit(max_terms).collect()
    )

    confirmed = (
        _count_term_matches(train_df, replace(seed_lexicon, weights=support_by_term))
        .filter(is_predictive)
        .filter("2 * leading >= toxic")
    )
    learned_weights = dict(
        confirmed.selectExpr("term", "toxic / (toxic + clean + 1)")
        .orderBy("term")
        .collect()
    )
    lexicon = replace(seed_lexicon, weights={**seed_lexicon.weights, **learned_weights})
    return replace(lexicon, cut=_find_best_threshold(train_df, lexicon))


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("label") != 1).alias("clean"),
    ]


def _count_words_and_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate the toxic and clean counts for every word and stem, keyed by ``term``."""
    min_length, max_length = _STEM_LENGTHS
    stems = f"transform(filter(sequence({min_length}, {max_length}), n -> n <= length(word)), n -> left(word, n) || '*')"
    terms = word_counts.select(
        "*", F.explode(F.array_append(F.expr(stems), F.col("word"))).alias("term")
    )
    return terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_term_matches(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count term matches by label. ``leading`` counts toxic ones with enough support relative to their text's top term."""

    def flag_leading_matches(texts: pa.Array) -> pa.Array:
        results = []
        for hits, _ in lexicon._scan(texts):
            min_support = _LEADING_SUPPORT_RATIO * max(
                map(lexicon.weights.get, hits), default=0
            )
            capped_counts = Counter(hits) & Counter(
                dict.fromkeys(hits, _MIN_OCCURRENCES)
            )
            results.append(
                [
                    (term, lexicon.weights[term] >= min_support)
                    for term in capped_counts.elements()
                ]
            )
        return pa.array(
            results, pa.list_(pa.struct({"term": pa.string(), "leads": pa.bool_()}))
        )

    matches = make_text_udf(
        flag_leading_matches, "array<struct<term: string, leads: boolean>>"
    )("text")
    leading_count = F.expr("count_if(leads AND label = 1) AS leading")
    return (
        df.select("label", F.inline(matches))
        .groupBy("term")
        .agg(*_label_counts(), leading_count)
    )


def _find_best_threshold(df: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold with the fewest misclassifications, midway between two log-scale histogram bins."""
    binned = df.select(
        "label", F.round(8 * F.log2(lexicon.density("text"))).alias("step")
    )
    histogram = (
        binned.groupBy("step")
        .agg(F.sum(2 * F.col("label") - 1).alias("gain"))
        .collect()
    )
    histogram = sorted((row for row in histogram if row.step is not None), reverse=True)
    gains = np.cumsum([row.gain for row in histogram])
    if not histogram or gains.max() <= 0:
        return lexicon.cut
    densities = [*(2 ** (row.step / 8) for row in histogram), 0.0]
    last_positive_bin = int(gains.argmax())
    return (densities[last_positive_bin] + densities[last_positive_bin + 1]) / 2
