"""Toxicity scores from a weighted grammar of clauses.

Words are mapped to symbols (insult, threat, target, negation, reported speech,
other).  Small finite-state transducers rewrite the symbols of a clause one
after the other: negation and reported speech take back what follows them, and
a target makes an insult worse and a threat count at all.  They are composed
into one transducer whose outputs carry weights; a clause scores the sum of its
outputs, a document the sum over its clauses.  So "you are an idiot" weighs
more than "idiot", and "he said idiot" or "not stupid" next to nothing.

Insults are learned: word beginnings that occur in labelled toxic documents and
almost never in others, which also covers inflected forms.  A logistic curve
fitted on the same rows turns a document's sum into a probability.  Texts that
are null or empty have the sum 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import row_slices

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

# Words of English, German, French and Spanish for the symbols that are not learned.
WORDS = {
    THREAT: "kill kills killed killing hurt hurts hurting destroy destroys destroyed destroying "
    "töten töte tötest tötet getötet umbringen umbringe umgebracht vernichten vernichte vernichtet "
    "tuer tué tuerai tuera détruire détruis détruit détruirai "
    "matar mato mataré matará matado matando destruir destruyo destruiré destruido",
    TARGET: "you your yourself u du dich dir dein ihr euch tu toi vous votre tú ti vosotros usted",
    NEGATION: "not no never nor isn't aren't nicht kein keine nie pas jamais nunca ni tampoco",
    REPORT: "said says called wrote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

_CLAUSE_END = re.compile(r"[.!?;:,\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SCOPE = 4  # words that a negation or a target reaches


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols; ``steps`` maps (state, symbol) to (state, output, weight).

    Without an entry the symbol passes unchanged and the state counts down to 0.
    """

    steps: dict[tuple[int, str], tuple[int, str, float]] = field(default_factory=dict)
    lasting: bool = False

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        rest = state if self.lasting else max(0, state - 1)
        return self.steps.get((state, symbol), (rest, symbol, 0.0))


def _scope(start: str, changes: dict[str, tuple[str, float]], lasting: bool = False) -> Transducer:
    """A transducer that applies ``changes`` to the symbols that follow ``start``."""
    states = (1,) if lasting else range(1, _SCOPE + 1)
    steps = {(s, start): (max(states), start, 0.0) for s in (0, *states)}
    steps |= {(s, a): (s if lasting else s - 1, *to) for s in states for a, to in changes.items()}
    return Transducer(steps, lasting)


# In the order in which they rewrite a clause.
GRAMMAR = (
    _scope(REPORT, {INSULT: (OTHER, 0.1), THREAT: (OTHER, 0.0)}, lasting=True),
    _scope(NEGATION, {INSULT: (OTHER, 0.1), THREAT: (OTHER, 0.0)}),
    _scope(TARGET, {INSULT: (OTHER, 1.5), THREAT: (OTHER, 2.0)}),
    _scope(INSULT, {TARGET: (OTHER, 0.5)}),
    _scope(THREAT, {TARGET: (OTHER, 2.0)}),
    Transducer({(0, INSULT): (0, OTHER, 1.0)}),
)


class Composed:
    """The composition of transducers, its states and moves built when first met."""

    def __init__(self, parts: tuple[Transducer, ...]):
        self.parts = parts
        self.start = (0,) * len(parts)
        self.moves: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]] = {}

    def weigh(self, symbols: Iterator[str]) -> float:
        state, total = self.start, 0.0
        for symbol in symbols:
            move = self.moves.get((state, symbol))
            if move is None:
                states, weight, at = [], 0.0, symbol
                for part, s in zip(self.parts, state, strict=True):
                    s, at, w = part.step(s, at)
                    states.append(s)
                    weight += w
                move = self.moves[state, symbol] = (tuple(states), weight)
            state = move[0]
            total += move[1]
        return total


class ClauseScorer:
    """Sums the weights of all clauses of a text that hold an insult or a threat."""

    def __init__(self, stems: list[str]):
        self.symbols = {w: s for s, words in WORDS.items() for w in words.split()}
        self.stems = tuple(stems)
        self.finder = ahocorasick.Automaton()
        for word in {*stems, *WORDS[THREAT].split()}:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()
        self.grammar = Composed(GRAMMAR)

    def _symbol(self, word: str) -> str:
        return self.symbols.get(word) or (INSULT if word.startswith(self.stems) else OTHER)

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        total, done = 0.0, 0
        for last, size in self.finder.iter(text):
            begin = last + 1 - size
            if begin < done or (begin and text[begin - 1].isalpha()):
                continue
            found = _CLAUSE_END.search(text, begin)
            end = found.start() if found else len(text)
            start = done + max((m.end() for m in _CLAUSE_END.finditer(text[done:begin])), default=0)
            total += self.grammar.weigh(map(self._symbol, _WORD.findall(text[start:end])))
            done = end
        return total


def learn_insults(
    labelled: DataFrame,
    text: str,
    label: str,
    least: int = 6,
    share: float = 0.01,
    purity: float = 0.9,
) -> list[str]:
    """Beginnings of words, 4 to 9 letters long, that mark texts with label 1.

    Each is in at least ``least`` such texts and a ``share`` of them all, and these are a
    share of ``purity`` of all texts with it.  Equal texts count once.  The ``share`` keeps out
    the rare words of a text that has been copied and edited many times.  Of nested
    beginnings the shortest is kept; the labelled texts bound their number.
    """
    labelled = labelled.dropDuplicates([text])
    enough = max(least, share * labelled.where(F.col(label) == 1).count())
    words = F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)
    starts = F.transform(
        words, lambda w: F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(9))), lambda n: F.left(w, n))
    )
    found = (
        labelled.select(F.col(label).alias("label"), F.explode(F.array_distinct(F.flatten(starts))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
        .where((F.col("toxic") >= enough) & (F.col("toxic") >= purity * F.col("all")))
    )
    kept: set[str] = set()
    for stem in sorted((r.stem for r in found.collect()), key=len):
        if not any(stem[:n] in kept for n in range(4, len(stem))):
            kept.add(stem)
    return sorted(kept)


def clause_weight(text: Column, stems: list[str]) -> Column:
    """The weight of all clauses of each text."""

    @F.arrow_udf("double")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(stems)
        for column in texts:
            found: list[float] = []
            for at, end in row_slices(column):
                found += map(scorer.score, column[at:end].to_pylist())
            yield pa.array(found, pa.float64())

    return weigh(text)


@dataclass(frozen=True)
class ToxicityModel:
    stems: list[str]
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from 0 to 1."""
        return 1 / (1 + F.exp(-(self.slope * F.log1p(clause_weight(text, self.stems)) + self.intercept)))


def fit(labelled: DataFrame, *, id_column="doc_id", text="text", label="toxic", training_rows=20_000) -> ToxicityModel:
    """Learn the insults and the curve from at most about ``training_rows`` labelled texts.

    The rows are chosen by a hash of their id, so the same rows give the same model.
    Rows without a label are left out.  Without rows of both labels every text scores 0.
    """
    known = labelled.where(F.col(label).isin(0, 1)).select(id_column, text, label)
    share = int(1_000_000 * min(1.0, training_rows / max(1, known.select(label).count())))
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share)
    stems = learn_insults(chosen, text, label)
    rows = chosen.select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(F.log1p(clause_weight(F.col(text), stems)))).alias("features"),
    ).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return ToxicityModel(stems, 0.0, -50.0)
        curve = LogisticRegression(regParam=1e-4).fit(rows)
    finally:
        rows.unpersist()
    return ToxicityModel(stems, float(curve.coefficients[0]), float(curve.intercept))
