"""Quality filtering by weak supervision.

Simple rules look at one property of a text each and vote "good", "bad" or not at all. No
rule is trusted as it stands: expectation-maximisation over the votes of the whole corpus
estimates how often each rule votes which way on good and on bad texts, and a document's
verdict is its posterior probability of being good. Only the number of documents for each
pattern of votes leaves the executors, at most 3 ** (number of rules) rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import words as W
from runlens.llm.storage import short_batches

GOOD, BAD, ABSTAIN = 1, 0, 2
REPEAT_WORDS = 8  # size of the word windows whose repeats count

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_digits", "n_ends", "n_common", "n_doubled",
)
STATS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

# Very frequent short words of English, French, German and Spanish prose.
COMMON_WORDS = (
    "the of and to in is that it for was with as on be at by this from or are "
    "le la les de des du et un une en que qui est pour dans au sur par "
    "der die das und ist von mit den zu ein eine nicht sich auf im dem "
    "el los las del que y es por con para su una se no al lo"
).split()


def _table(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_LOWER = _table(bytes(range(97, 123)))
_DIGIT = _table(b"0123456789")
_END = _table(b".!?:;\"'")


def _hashes_of(words: list[str]) -> np.ndarray:
    raw, at = W.utf8(pa.array(words))
    return np.sort(W.word_hashes(raw, at[:-1], at[1:]))


_COMMON = _hashes_of(sorted(set(COMMON_WORDS)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each key: whether it occurs again anywhere, and whether it did before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _count(texts: pa.Array) -> list[np.ndarray]:
    raw, at = W.utf8(texts)
    starts, ends, word_at = W.word_spans(raw, at)
    hashes = W.word_hashes(raw, starts, ends)
    salt = W.mix(np.arange(1, len(texts) + 1, dtype=np.uint64))  # repeats count within a text
    n_in = lambda where: np.diff(np.searchsorted(where, at))

    breaks = raw == 10
    line_at = np.unique(np.concatenate([np.flatnonzero(breaks) + 1, at[:-1]]))
    line_at = line_at[line_at < len(raw)]
    line_end = np.append(line_at[1:], len(raw))[: len(line_at)]
    line_text = np.searchsorted(at, line_at, "right") - 1
    line_end = line_end - (breaks[line_end - 1] & (line_end > line_at))
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_at)
    line_at, line_end, line_text = line_at[has_word], line_end[has_word], line_text[has_word]
    _, seen_before = _repeats(W.word_hashes(raw, line_at, line_end) ^ salt[line_text])

    windows, where = W.window_hashes(hashes, word_at, REPEAT_WORDS)
    window_text = np.searchsorted(word_at, where, "right") - 1
    again, _ = _repeats(windows ^ salt[window_text])
    repeated = W.covered(len(starts), where[again], REPEAT_WORDS)

    last_word = ends[np.searchsorted(starts, line_end) - 1] - 1
    in_text = lambda marked: np.bincount(line_text[marked], minlength=len(texts))
    found = _COMMON[np.minimum(np.searchsorted(_COMMON, hashes), len(_COMMON) - 1)] == hashes
    doubled = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    inner = np.flatnonzero((raw & 0xC0) == 0x80)  # bytes within a character
    upper = n_in(np.flatnonzero(_UPPER[raw]))
    return [
        np.diff(word_at),
        W.per_text(ends - starts, word_at) - n_in(inner),
        n_in(np.flatnonzero(_SYMBOL[raw])),
        in_text(seen_before),
        W.per_text(repeated, word_at),
        in_text(slice(None)),
        upper,
        upper + n_in(np.flatnonzero(_LOWER[raw])),
        n_in(np.flatnonzero(_DIGIT[raw])),
        in_text(_END[raw[last_word]]),
        W.per_text(found, word_at),
        W.per_text(doubled, word_at),
    ]


def text_stats(text: Column | str) -> Column:
    """Counts over a whole text, one struct field each (see COUNTS).

    ``word_chars`` are the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_repeat_words`` the
    words in windows of eight that occur twice or more in the text. NULL counts as empty.
    """

    @F.arrow_udf(STATS)
    def stats(texts: pa.Array) -> pa.Array:
        parts = [_count(part) for part in W.pieces(texts)]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)

    return stats(text)


def rule_votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on the text whose stats ``s`` are: good, bad or abstain."""
    words, lines, letters = (F.greatest(s[c], F.lit(1)) for c in ("n_words", "n_lines", "n_letters"))

    def vote(value: Column, good: Column | None, bad: Column) -> Column:
        known = F.when(bad, BAD) if good is None else F.when(bad, BAD).when(good, GOOD)
        return F.when(value.isNull(), ABSTAIN).otherwise(F.coalesce(known, F.lit(ABSTAIN)))

    symbols, length = s.n_symbols / words, s.word_chars / words
    common, ends, doubled = s.n_common / words, s.n_ends / lines, s.n_doubled / words
    return {
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.1),
        "word_length": vote(length, length.between(3.5, 6.5), (length < 2.5) | (length > 10)),
        "common_words": vote(common, common > 0.1, common < 0.04),
        "line_ends": vote(ends, ends > 0.95, ends < 0.5),
        "doubled_words": vote(doubled, doubled < 0.02, doubled > 0.2),
        "repeated_words": vote(s.n_repeat_words / words, None, s.n_repeat_words > 0.2 * words),
        "repeated_lines": vote(s.n_dup_lines / lines, None, s.n_dup_lines > 0.3 * lines),
        "capitals": vote(s.n_upper / letters, None, s.n_upper > 0.4 * letters),
        "digits": vote(s.n_digits / words, None, s.n_digits > words),
    }


@dataclass(frozen=True)
class RuleModel:
    """``prior``: share of good texts; ``agree[rule] = (p, q)``: how often the rule, when it
    votes, says "good" of a good and of a bad text."""

    prior: float
    agree: dict[str, tuple[float, float]]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a text is good."""
        odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        terms = []
        for rule, (p, q) in self.agree.items():
            said_good, said_bad = float(np.log(p / q)), float(np.log((1 - p) / (1 - q)))
            terms.append(F.when(votes[rule] == GOOD, said_good).when(votes[rule] == BAD, said_bad).otherwise(0.0))
        return 1 / (1 + F.exp(-reduce(add, terms, odds)))


def fit_rules(patterns: np.ndarray, n: np.ndarray, rules: list[str], rounds: int = 100) -> RuleModel:
    """Expectation-maximisation over vote patterns (a row each) seen ``n`` times.

    It starts from the majority of each pattern's votes, which also settles which of the two
    classes is the good one. Counts are smoothed as if every rule had also voted twice more
    for the truth than against it, so no estimate is 0 or 1 and no data gives a usable model.
    """
    good, bad = patterns == GOOD, patterns == BAD
    n = n.astype(np.float64)
    belief = (good.sum(1) + 1.0) / (good.sum(1) + bad.sum(1) + 2.0)
    for _ in range(rounds):
        yes, no = (n * belief)[:, None], (n * (1 - belief))[:, None]
        prior = float((yes.sum() + 1) / (n.sum() + 2))
        p = ((yes * good).sum(0) + 2) / ((yes * (good | bad)).sum(0) + 3)
        q = ((no * good).sum(0) + 1) / ((no * (good | bad)).sum(0) + 3)
        odds = np.log(prior / (1 - prior)) + good @ np.log(p / q) + bad @ np.log((1 - p) / (1 - q))
        belief = 1 / (1 + np.exp(-odds))
    return RuleModel(prior, {r: (float(a), float(b)) for r, a, b in zip(rules, p, q, strict=True)})


def learn_rules(stats: DataFrame, column: str = "stats") -> RuleModel:
    """Estimate the rules' accuracies from the votes on every row of ``stats``."""
    votes = rule_votes(F.col(column))
    rows = stats.groupBy(*[v.alias(r) for r, v in votes.items()]).agg(F.count(F.lit(1)).alias("n")).collect()
    table = np.array([list(r) for r in rows], np.int64).reshape(-1, len(votes) + 1)
    return fit_rules(table[:, :-1], table[:, -1], list(votes))


def base_failed(s: Column) -> Column:
    """Texts that no vote can save: under 20 words, or over 30% of them in repeated windows."""
    return (s.n_words < 20) | (100 * s.n_repeat_words > 30 * s.n_words)


def is_kept(s: Column, model: RuleModel) -> Column:
    return ~base_failed(s) & (model.probability(rule_votes(s)) >= 0.5)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is good, with all their columns.

    NULL and empty texts go, rows are judged one by one (repeated ones alike), and an empty
    table stays empty. Columns may have any names but ``_stats``.
    """
    short_batches(docs.sparkSession)
    judged = docs.withColumn("_stats", text_stats("text"))
    return judged.where(is_kept(F.col("_stats"), learn_rules(judged, "_stats"))).drop("_stats")
