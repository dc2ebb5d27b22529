"""Personal data in texts: exact formats, and further spans that a boosted model recognises.

E-mail addresses, IPv4 addresses, payment cards and international phone
numbers have checkable formats and are always found.  Personal data in other
shapes comes from generators that propose nearly everything that could be
some.  Boosted trees score each proposal by its format and context.  They learn
from the proposals that a format check or a naming word ("token =") confirms,
without seeing that check or word, and so also recognise their like elsewhere.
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

from tasalab.llm.boosting import BoostedTrees, fit_trees
from tasalab.llm.common import staged, whole_text

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits matches from its start or not at all, so later starts in it are skipped.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Generators of further candidates: long numbers in any grouping, long mixed codes, written-out addresses.
_CANDIDATES = {
    "number": re.compile(r"(?<![0-9])[0-9](?:[ ().:/-]{0,2}[0-9]){6,}"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{16,}"),
    "contact": re.compile(r"(?<![\w.%+-])[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)*"),
}
#: Words that name what follows as personal or secret.
_NAMED = re.compile(r"(?:token|password|passwd|secret|key|iban|ssn|passport|account|card|phone|tel|mail)\W{1,4}$", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in a checkable format: leftmost, not overlapping within a kind, by kind and then start."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            found.append(("email", start, free := match.end()))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *match.span()) for kind, pattern in _CANDIDATES.items() for match in pattern.finditer(text)]


def candidate_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and close context of a candidate, without the quotes and signs that come with a naming word."""
    span, before, after = text[start:end], text[max(0, start - 1):start], text[end:end + 1]
    groups = [len(group) for group in _NOT_DIGIT.split(span) if group]
    digits, letters = sum(groups), sum(map(str.isalpha, span))
    return [list(_CANDIDATES).index(kind), len(span), digits, letters, len(span) - digits - letters, len(groups),
            max(groups, default=0), min(groups, default=0), len(set(span)) / len(span), span.count("."),
            before == "+", before.isalnum(), after.isalnum(), span.isupper()]


@dataclass(frozen=True)
class PiiModel:
    """Trees and, for each kind of candidate, the least score at which it is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All exact spans, then the candidates that pass and overlap neither these nor a better candidate."""
        if not _ANY.search(text):
            return []
        found = exact_spans(text)
        proposed = [c for c in candidates(text) if c[0] in self.thresholds]
        if not proposed:
            return found
        taken = np.zeros(len(text), bool)
        for _, start, end in found:
            taken[start:end] = True
        scores = self.trees.score(np.array([candidate_features(text, *c) for c in proposed], float))
        more = []
        for i in np.argsort(-scores, kind="stable"):
            kind, start, end = proposed[i]
            if scores[i] >= self.thresholds[kind] and not taken[start:end].any():
                taken[start:end] = True
                more.append(proposed[i])
        return found + sorted(more)


def fit(docs: DataFrame, max_candidates: int = 50_000) -> PiiModel:
    """Learn from all candidates of all documents.

    Spark counts them by their features, each taken to the next of a few cuts, as
    the trees tell no more apart.  Should that leave more than ``max_candidates``
    different ones, the cuts get fewer; no candidate is left out.

    Only some of the personal data is confirmed, so the trees' score is the
    chance of being personal data times the share of it that is confirmed.  The
    mean score of a kind's confirmed candidates estimates that share, and half
    of it is the threshold.  A kind of which none is confirmed is never taken.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                proposed = candidates(text) if _ANY.search(text) else []
                known = exact_spans(text) if proposed else []
                for kind, start, end in proposed:
                    sure = any(a < end and start < b for _, a, b in known) or _NAMED.search(text[max(0, start - 16):start])
                    found[(*map(float, candidate_features(text, kind, start, end)), bool(sure))] += 1
            yield pd.DataFrame([(key[:-1], key[-1], n) for key, n in found.items()], columns=["x", "sure", "n"])

    found = staged(docs.select(whole_text().alias("text")).mapInPandas(rows, "x array<double>, sure boolean, n long")
                   .groupBy("x", "sure").agg(F.sum("n").alias("n")), "pii-candidates")
    values = found.select("n", F.posexplode("x").alias("column", "value")).groupBy("column", "value").agg(F.sum("n").alias("n")).toPandas()
    if values.empty:
        return PiiModel(BoostedTrees(), {})
    columns = [group.sort_values("value") for _, group in values.groupby("column")]
    for bins in (12, 8, 6, 4, 3, 2):
        cuts = [_cuts(group["value"].to_numpy(), group["n"].to_numpy(), bins) for group in columns]
        cuts[0] = columns[0]["value"].tolist()[:-1]  # the kinds stay apart
        places = [F.lit(0) + sum((F.col("x")[i] > cut).cast("int") for cut in at) for i, at in enumerate(cuts)]
        patterns = staged(found.groupBy(F.array(*places).alias("x"), "sure").agg(F.sum("n").alias("n"), F.min(F.col("x")[0]).alias("kind")), "pii-patterns")
        if patterns.count() <= max_candidates:
            break
    learnt = patterns.toPandas()
    x, sure, n = np.stack(learnt["x"]), learnt["sure"].to_numpy(bool), learnt["n"].to_numpy(float)
    order = np.lexsort((sure, *x.T))  # the same sums whatever order the rows came in
    x, sure, n, kinds = x[order], sure[order], n[order], learnt["kind"].to_numpy(int)[order]
    x = np.column_stack([np.array([*at, np.inf])[x[:, i]] for i, at in enumerate(cuts)])
    trees = fit_trees(x, sure.astype(float), n, cuts, shrink=5.0)
    scores = trees.score(x)
    return PiiModel(trees, {list(_CANDIDATES)[kind]: float(np.average(scores[at], weights=n[at]) / 2)
                            for kind in np.unique(kinds[sure]) for at in [sure & (kinds == kind)]})


def _cuts(values: np.ndarray, counts: np.ndarray, bins: int) -> list[float]:
    """Values, ascending, that part the counted rows into about equal shares."""
    ranks = np.floor(np.linspace(0, 1, bins) * (counts.sum() - 1))
    return np.unique(values[np.searchsorted(counts.cumsum(), ranks, side="right")])[:-1].tolist()


def with_spans(docs: DataFrame, model: PiiModel, name: str = "spans") -> DataFrame:
    """``docs`` with an array of found spans (kind, start, end in code points, end exclusive).

    The kinds of ``KINDS`` come first, in that order.  NULL and empty texts
    have no spans.  An older column of that name is replaced.
    """

    @F.pandas_udf(SPANS)
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in model.spans(text)] for text in texts],
                         dtype=object)

    return docs.withColumn(name, per_text(whole_text()))


def redacted(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in brackets; NULL texts stay NULL.

    Where spans overlap, the whole stretch gets the name of the first.
    """

    @F.pandas_udf("string")
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else _redact(text, model.spans(text)) for text in texts], dtype=object)

    return docs.withColumn("text", per_text(F.col("text").cast("string"))).select(*docs.columns)


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
