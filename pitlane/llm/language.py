"""Language identification: known words first, shorter and shorter character runs
for the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import written

#: Runs of letters; text is lower-cased first.
WORD = re.compile(r"[^\W\d_]+")
LONGEST_RUN = 4
UNDETERMINED = "und"


@dataclass
class Frequencies:
    """How often languages have each entry, as a sparse table: the pairs of entry ``i``
    are at ``starts[i]`` to ``starts[i + 1]``. A gain is the log frequency above that of
    an entry the language lacks, which is in ``missing``."""

    rows: dict[str, int]
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    missing: np.ndarray

    def pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the pairs of some entries, and how many each entry has."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        return np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class LanguageModel:
    """Log frequencies of words and of character runs in each language."""

    languages: list[str]
    words: Frequencies
    runs: Frequencies


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 20_000,
    least_documents: int = 200,
) -> LanguageModel:
    """Count words and character runs per language in labelled documents.

    About ``max_documents`` documents are used, chosen by a hash of their text. All
    languages have the same limit, which is as high as that allows but never below
    ``least_documents``; a language with fewer documents is used whole, so rare ones
    are learned from a corpus of any size. The model keeps every word and run of
    these documents, but only for the languages that have it, so the limit on documents
    also bounds what reaches the driver and the workers. Rows with a null text or
    language are left out; without any row the model knows no language and every
    prediction is ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    limit = max(_common_limit(list(sizes.values()), max_documents), least_documents)
    below = [(lang, int(min(limit / n, 1) * (1 << 20)) + 1) for lang, n in sizes.items()]
    shares = labelled.sparkSession.createDataFrame(below, "of string, below long")
    rows = rows.join(F.broadcast(shares), F.col("lang") == F.col("of"))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("below"))
    words = (
        rows.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
        .where("entry != ''")
        .groupBy("lang", "entry")
        .agg(F.count("*").alias("n"))
    )
    words = written(words, "word-counts")
    run_at = f"""flatten(transform(sequence(1, {LONGEST_RUN}), k -> transform(
        sequence(1, greatest(length(entry) + 3 - k, 1)), i -> substring(concat('<', entry, '>'), i, k))))"""
    runs = words.select("lang", F.explode(F.expr(run_at)).alias("entry"), "n").groupBy("lang", "entry")
    found = [words.toArrow(), runs.agg(F.sum("n").alias("n")).toArrow()]
    languages = sorted(pc.unique(found[0]["lang"]).to_pylist())
    return LanguageModel(languages, *(_frequencies(counts, languages) for counts in found))


def _common_limit(sizes: list[int], total: int) -> float:
    """The limit for each size at which the sizes, so cut, add up to ``total``; the
    largest size if they never exceed it."""
    left = total
    for k, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - k) > left:
            return left / (len(sizes) - k)
        left -= size
    return max(sizes, default=0)


def _frequencies(counts: pa.Table, languages: list[str]) -> Frequencies:
    entries = counts["entry"].combine_chunks().dictionary_encode()
    rows = entries.indices.to_numpy()
    language = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy().astype(np.int32)
    n = counts["n"].to_numpy()
    # A language counts an entry that it lacks as half a time.
    missing = np.log(0.5 / np.bincount(language, n, len(languages)))
    order = np.lexsort((language, rows))
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(entries.dictionary)))]).astype(np.int64)
    names = {entry: row for row, entry in enumerate(entries.dictionary.to_pylist())}
    return Frequencies(names, starts, language[order], np.log(2.0 * n[order]), missing)


class LongestRuns(dict):
    """The row of the longest known run that some characters start with; -1 for none."""

    def __init__(self, runs: dict[str, int]):
        self.runs = runs

    def __missing__(self, characters: str) -> int:
        shorter = (characters[:k] for k in range(len(characters), 0, -1))
        self[characters] = row = next((self.runs[r] for r in shorter if r in self.runs), -1)
        return row


class LanguageScorer:
    """Scores texts in one worker; remembers the scores of unseen words in up to about
    ``memory`` bytes."""

    def __init__(self, model: LanguageModel, memory: int = 64 << 20):
        self.model = model
        self.most = memory // (8 * len(model.languages) + 200) if model.languages else 0
        self._forget()

    def _forget(self) -> None:
        self.unseen: dict[str, int] = {}
        self.longest = LongestRuns(self.model.runs.rows)
        self.scores = np.zeros((1024, len(self.model.languages)))

    def _add(self, words: list[str]) -> None:
        """Score words that training did not have: at each place the longest known run
        that starts there, averaged over the places."""
        runs, languages = self.model.runs, len(self.model.languages)
        marked = [f"<{word}>" for word in words]
        found = np.array([self.longest[m[i : i + LONGEST_RUN]] for m in marked for i in range(len(m))])
        places = np.array([len(m) for m in marked])
        word = np.repeat(np.arange(len(words)), places)[found >= 0]
        at, sizes = runs.pairs(found[found >= 0])
        cell = np.repeat(word, sizes) * languages + runs.language[at]
        sums = np.bincount(cell, runs.gain[at], len(words) * languages).reshape(-1, languages)
        sums += np.bincount(word, minlength=len(words))[:, None] * runs.missing
        used = len(self.unseen)
        if used + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((used + len(words), languages))])
        self.scores[used : used + len(words)] = sums / places[:, None]
        self.unseen.update(zip(words, range(used, used + len(words))))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        known = self.model.words
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 1 << 14):
            part = words[start : start + (1 << 14)]
            rows = [known.rows.get(w, -1) for w in part]
            others = [w for w, row in zip(part, rows) if row < 0]
            rows = np.array([row for row in rows if row >= 0], np.int64)
            at, _ = known.pairs(rows)
            total += len(rows) * known.missing + np.bincount(known.language[at], known.gain[at], len(total))
            if others:
                if len(self.unseen) > self.most:
                    self._forget()
                fresh = list({w for w in others if w not in self.unseen})
                if fresh:
                    self._add(fresh)
                total += self.scores.take([self.unseen[w] for w in others], axis=0).sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predicted_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct (lang, score): the likeliest language of each whole text and its
    share of the probability.

    ``und`` with score 0 stands for null texts and texts without a letter. A tie
    goes to the language that sorts first. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorer: list[LanguageScorer] = []

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(LanguageScorer(shared.value))
        found = [scorer[0].predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"],
        )

    return identify(docs[text_col])


def in_known_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` whose language is clear: not ``und`` and at least
    ``least_score`` of the probability. Columns stay as they are."""
    found = predicted_language(docs, model, text_col)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= least_score))
