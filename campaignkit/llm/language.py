"""Language identification by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams by rank.  A document's
own ranking is compared with each profile by the out-of-place distance: how
far every n-gram lies from its place in the profile, with the greatest distance
for one the profile lacks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: N-grams in a profile.
PROFILE_SIZE = 400
#: Labelled documents per language from which its profile is counted, on average.
SAMPLE_PER_LANGUAGE = 3000

_BITS = 21  # of one Unicode character


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(codes, counts) of all 1- to 3-grams of a whole text.

    Letters are lower-cased; everything between words is one blank, which
    n-grams of two and three may hold.  A code holds the characters themselves.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]])
    points = points[np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]]
    pairs = points[:-1] << _BITS | points[1:]
    triples = points[:-2] << 2 * _BITS | pairs[1:]
    codes = np.sort(np.concatenate([points[points != 0], pairs, triples[points[1:-1] != 0]]))
    if len(points) < 3:  # no letter
        return codes[:0], codes[:0]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[starts], np.diff(np.r_[starts, len(codes)])


def _most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes by falling count, ties by code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:size]


def learn_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, by rank, from ``labelled`` (doc_id, text, lang).

    N-grams are counted over a sample of whole documents: about
    ``sample_per_language`` of each language, chosen by a hash of their ids, or
    all if there are fewer.  Rows with a null language or text teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, sample_per_language / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in by_lang.items():
                codes, places = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    counted = rows.where(chosen).select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    ranked = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    )
    profiles: dict[str, list[int]] = {}
    for row in ranked.where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


class RankOrderClassifier:
    """Predicts the language whose profile a text's ranking is nearest to."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), size
        self.codes = np.array(sorted({code for profile in profiles.values() for code in profile}), dtype=np.int64)
        self.ranks = np.full((len(self.languages), len(self.codes)), -1, dtype=np.int64)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.codes, profiles[language])] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, closeness from 0 to 1); ties go to the first language by name."""
        own = _most_frequent(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        places = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = np.where(self.codes[places] == own, self.ranks[:, places], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), self.size).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole text of ``docs``.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if no profile was learned.  Repeated rows give repeated results,
    other columns are ignored, and an empty table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = RankOrderClassifier(profiles)
        for batch in batches:
            made = [classifier.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([language for language, _ in made], pa.string()),
                    pa.array([score for _, score in made], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no profile learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Languages of all ``docs``, learned from those that are labelled and not held out.

    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  Documents without an
    id are held out.
    """
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_languages(docs, profiles).select(
        "doc_id", F.coalesce(held_out(), F.lit(True)).alias("held_out"), "lang_pred", "score"
    )


def settle_languages(docs: DataFrame, least_score: float = 0.0) -> DataFrame:
    """``docs`` with a language each: a missing ``lang`` (null or ``und``) becomes the predicted one.

    Documents go whose language can't be told: those without a text or a letter, and
    those without a label whose prediction scores below ``least_score``.  A given label
    stays.  Without any usable label no language has a profile; then every text with a
    letter stays as it is.  Repeated rows are treated alike, other columns are kept, and
    an empty table gives an empty result.
    """
    profiles = learn_profiles(docs.where(~held_out()).where(F.col("lang") != UNDETERMINED))
    place = docs.columns.index("lang")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = RankOrderClassifier(profiles)

        def settled(text: str | None, lang: str | None) -> tuple[bool, str | None]:
            if not profiles:
                return len(ngram_counts(text)[0]) > 0, lang
            predicted, score = classifier.predict(text)
            labelled = lang is not None and lang != UNDETERMINED
            return predicted != UNDETERMINED and (labelled or score >= least_score), lang if labelled else predicted

        for batch in batches:
            found = [settled(text.as_py(), lang.as_py()) for text, lang in zip(batch.column("text"), batch.column("lang"))]
            langs = pa.array([lang for _, lang in found], batch.schema.field("lang").type)
            yield batch.set_column(place, "lang", langs).filter(pa.array([stays for stays, _ in found], pa.bool_()))

    return docs.mapInArrow(settle, docs.schema)
