"""Toxicity of texts, by weighted finite-state patterns over clauses.

Words are read as symbols: insult, threat, target, negation, reported speech.
Small transducers mark what a negation or a report covers and then name the
pattern that an insult or threat stands in.  They are composed into one
machine, which reads each clause once.  The patterns' weights, and insults
that the built-in list lacks, are learnt from labelled documents.  What a
clause negates or reports never speaks for toxicity, whatever the labels say.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import bounded_sample, staged, whole_text

#: Words of each symbol in English, German, Spanish and French.
WORDS = {
    "insult": """idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown clowns imbecile
        dumb vermin idioten dummkopf abschaum idiota imbécil escoria basura idiote imbécile ordure débile""",
    "threat": "kill hurt destroy beat shoot stab burn töten umbringen schlagen matar golpear quemar tuer frapper détruire",
    "target": """you your yours he she they him her them u du ihr dich euch sie tú usted ustedes ellos ellas tu vous ils
        elles toi""",
    "negation": "not no never isn aren don doesn didn won nicht kein keine nie nunca jamás ne pas jamais",
    "report": """said says wrote called calls quoted quote claimed reportedly sagte schrieb nannte dijo escribió llamó dit
        écrit appelé""",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
MATCHED = frozenset(word for word, symbol in SYMBOLS.items() if symbol in ("insult", "threat"))

_word = re.compile(r"[^\W\d_]+")
_clauses = re.compile(r"[^.!?;:\n]+")
REACH = 3  # words that a negation covers
BUILT_IN = 3.0  # log-odds of a built-in insult or threat

Machine = dict[tuple[str, str], tuple[str, tuple[str, ...]]]


def _negation() -> Machine:
    """Marks an insult or threat that follows a negation within ``REACH`` words."""
    table: Machine = {}
    for left in range(REACH + 1):
        after = str(max(0, left - 1))
        for symbol in [*WORDS, "other"]:
            table[str(left), symbol] = (after, (symbol,))
        table[str(left), "negation"] = (str(REACH), ())
        if left:
            table |= {(str(left), symbol): (after, (f"negated {symbol}",)) for symbol in ("insult", "threat")}
    return table


def _report() -> Machine:
    """Marks what follows a verb of reported speech in the clause."""
    table: Machine = {}
    for symbol in ["insult", "threat", "negated insult", "negated threat", "target", "other", "report"]:
        table["own", symbol] = ("own", (symbol,))
        table["quoted", symbol] = ("quoted", ("reported",) if "insult" in symbol or "threat" in symbol else (symbol,))
    table["own", "report"] = table["quoted", "report"] = ("quoted", ())
    return table


def _pattern() -> Machine:
    """Names each match by whether its clause has named a target before, or names one right after."""
    table: Machine = {}
    for state in ("none", "aimed", "open"):
        for symbol in ("insult", "threat"):
            table[state, symbol] = ("aimed", (f"aimed {symbol}",)) if state == "aimed" else ("open", (symbol,))
            table[state, f"negated {symbol}"] = (state, ("negated",))
        table[state, "reported"] = (state, ("reported",))
        table[state, "other"] = (state, ())
        table[state, "target"] = ("aimed", ("aimed after",) if state == "open" else ())
    return table


def compose(first: Machine, second: Machine, starts: tuple[str, str]) -> Machine:
    """One machine that does what ``second`` does with the output of ``first``; its states are pairs of theirs."""
    table: Machine = {}
    waiting, seen = [starts], {starts}
    while waiting:
        a, b = waiting.pop()
        for (state, symbol), (next_a, middle) in first.items():
            if state == a:
                next_b, out = b, []
                for part in middle:
                    next_b, more = second[next_b, part]
                    out += more
                table[f"{a}|{b}", symbol] = (f"{next_a}|{next_b}", tuple(out))
                if (next_a, next_b) not in seen:
                    seen.add((next_a, next_b))
                    waiting.append((next_a, next_b))
    return table


START = "0|own|none"
GRAMMAR = compose(compose(_negation(), _report(), ("0", "own")), _pattern(), ("0|own", "none"))
HARMLESS = ("negated", "reported")
PATTERNS = ["insult", "aimed insult", "aimed after", "threat", "aimed threat", *HARMLESS]
FEATURES = [*PATTERNS, "clauses", "different words", "matches in 100 words", "evidence"]
STEMS = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class Lexicon:
    """Learnt insults with their log-odds: whole words, and stems that stand for all words they begin."""

    words: dict[str, float]
    stems: dict[str, float]

    def strong(self, words: set[str]) -> dict[str, float]:
        """The insults and threats among some words, each with the log-odds of its best term."""
        found = dict.fromkeys(words & MATCHED, BUILT_IN)
        for word in words & self.words.keys():
            found[word] = max(found.get(word, 0.0), self.words[word])
        for size in STEMS:
            if not self.stems.keys().isdisjoint([word[:size] for word in words]):
                for word in words:
                    found[word] = max(found.get(word, 0.0), self.stems.get(word[:size], 0.0))
        return {word: weight for word, weight in found.items() if weight}

    def features(self, text: str) -> list[float]:
        """Logarithmic counts of the patterns that the clauses of a text match; all 0 if there are none."""
        text = text.lower()
        words = _word.findall(text)
        strong = self.strong(set(words))
        if not strong:
            return [0.0] * len(FEATURES)
        found, meant, clauses = Counter(), set(), 0
        for clause in _clauses.findall(text):
            read = _word.findall(clause)
            if strong.keys().isdisjoint(read):
                continue
            state, here = START, set()
            for word in read:
                symbol = SYMBOLS.get(word) or ("insult" if word in strong else "other")
                state, out = GRAMMAR[state, symbol]
                found.update(out)
                if word in strong and out and out[0] not in HARMLESS:
                    here.add(word)
            meant |= here
            clauses += bool(here)
        counts = [found[pattern] for pattern in PATTERNS]
        matches = sum(found[pattern] for pattern in PATTERNS if pattern not in HARMLESS)
        return np.log1p([*counts, clauses, len(meant), 100 * matches / len(words),
                         sum(strong[word] for word in meant)]).tolist()


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: Iterator[str]) -> np.ndarray:
        rows = np.array([self.lexicon.features(text) for text in texts]).reshape(-1, len(FEATURES))
        return 1 / (1 + np.exp(-np.clip(np.c_[rows, np.ones(len(rows))] @ self.weights, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 30_000, ridge: float = 0.1) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, ``label`` 0 or 1) covers.

    About ``max_rows`` labels at most are used, chosen by a hash of doc_id.
    NULL labels are left out.  Without labels of both kinds only the built-in
    words count, and any match scores over 0.5.
    """
    known = staged(bounded_sample(labels.where(F.col(label).isNotNull()), "doc_id", max_rows)
                   .groupBy("doc_id").agg(F.max(label).cast("double").alias("y")), "toxicity-labels")
    # At most max_rows rows of 16 bytes.
    rows = staged(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(known), "doc_id").select("text", "y"),
                  "toxicity-rows")
    lexicon = learn_insults(rows)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.features(text) for text in texts], dtype=object)

    learnt = rows.select(features("text").alias("x"), "y").toPandas()  # max_rows short rows of numbers
    signs = np.array([-1.0 if name in HARMLESS else 1.0 for name in FEATURES] + [0.0])
    if learnt["y"].nunique() < 2:
        return ToxicityModel(lexicon, np.r_[signs[:-1], -2.0])
    x, y = np.c_[np.stack(learnt["x"]), np.ones(len(learnt))], learnt["y"].to_numpy()
    used = np.ones(len(signs), dtype=bool)
    while True:  # at most once for each feature
        weights = np.zeros(len(signs))
        weights[used] = _logistic(x[:, used], y, ridge * np.abs(signs[used]))
        if not (wrong := weights * signs < 0).any():
            return ToxicityModel(lexicon, weights)
        used &= ~wrong


def _logistic(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        weights = weights - np.linalg.solve(curvature, x.T @ (p - y) + penalty * weights)
    return weights


def learn_insults(rows: DataFrame, least_gain: float = 15.0, most: int = 2000) -> Lexicon:
    """The ``most`` telling words and stems that mainly toxic texts hold, in too many of them for chance.

    ``least_gain`` is the logarithm of how much likelier the labels of the
    texts with the word are if it tells toxic texts than if it doesn't.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, y in batch.itertuples(index=False):
                words = set(_word.findall(text.lower()))
                seen[int(y > 0)].update({f"{word}$" for word in words}
                                        | {word[:size] for size in STEMS for word in words if len(word) >= size})
                seen[int(y > 0)][""] += 1
        terms = list(seen[0].keys() | seen[1].keys())
        for start in range(0, len(terms), 100_000):
            part = terms[start:start + 100_000]
            yield pd.DataFrame({"term": part, "clean": [seen[0][t] for t in part], "toxic": [seen[1][t] for t in part]})

    totals = staged(rows.select("text", "y").mapInPandas(count, "term string, clean long, toxic long")
                    .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-terms")
    whole = totals.where("term = ''").first()
    if whole is None or not whole["toxic"] or not whole["clean"]:
        return Lexicon({}, {})
    toxic, clean = F.col("toxic"), F.col("clean")
    share = whole["toxic"] / (whole["toxic"] + whole["clean"])
    own = toxic / (toxic + clean)
    gain = toxic * F.log(own / share) + clean * F.log(F.greatest((1 - own) / (1 - share), F.lit(1e-12)))
    odds = F.log((toxic + 0.5) / (whole["toxic"] + 1)) - F.log((clean + 0.5) / (whole["clean"] + 1))
    best = (totals.where("term <> '' AND toxic > 2").where(own > max(0.6, share)).where(gain >= least_gain)
            .select("term", odds.alias("odds")).orderBy(F.desc("odds"), "term").limit(most).collect())
    odds_of = {row["term"]: row["odds"] for row in best}
    return Lexicon({term[:-1]: odds for term, odds in odds_of.items() if term.endswith("$")},
                   {term: odds for term, odds in odds_of.items() if not term.endswith("$")})


def scored(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic (NULL and empty texts too); replaces a column of that name."""

    @F.pandas_udf("double")
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn(name, per_text(whole_text()))
