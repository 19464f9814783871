"""Quality filtering by weak supervision: rules vote or abstain instead of each being a veto.

Every rule looks at one property of a text and votes "bad", votes "good" or
abstains. Each property has several rules that look at it from different sides,
so one rule that misreads a style (long words where a script writes no spaces)
stands alone, while junk is called bad by most rules of its property.

How far each vote can be trusted is not set by hand: expectation maximisation
estimates, over all documents, how often each rule gives each vote to good texts
and to texts that are bad in one of the properties, and from that the probability
that a text is good. A text is kept when this probability reaches a threshold.

All that the estimate needs is how many documents cast each combination of
votes. There are at most ``3 ** rules`` combinations, whatever the corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.llm.text_signals import Signals, signal_columns
from peerscore.operators.positions import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2


def ratio_vote(part: str, whole: str, good_to: float, bad_from: float) -> Column:
    """"Good" up to one ratio, "bad" from another, no vote between them or without a whole."""
    ratio = F.try_divide(F.col(part), F.col(whole))
    return F.when(ratio >= bad_from, BAD).when(ratio <= good_to, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, dict[str, Column]]:
    """The vote of every rule by property, over the columns of ``Signals`` and ``Details``."""
    length = F.try_divide("word_chars", "n_words")
    return {
        "symbols": {
            "symbols": ratio_vote("n_symbols", "n_words", good_to=0.02, bad_from=0.2),
            "symbol_words": ratio_vote("n_symbol_words", "n_words", good_to=0.02, bad_from=0.15),
            "marks": ratio_vote("n_marks", "word_chars", good_to=0.06, bad_from=0.1),
        },
        "shouting": {
            "capitals": ratio_vote("n_capital_words", "n_words", good_to=0.1, bad_from=0.4),
            "exclamations": ratio_vote("n_exclamations", "n_words", good_to=0.05, bad_from=0.3),
            "mark_runs": ratio_vote("n_mark_runs", "n_words", good_to=0.01, bad_from=0.1),
        },
        "repetition": {
            "stutters": ratio_vote("n_stutters", "n_words", good_to=0.02, bad_from=0.2),
            "repeats": ratio_vote("n_repeat_words", "n_words", good_to=0.05, bad_from=0.2),
            "lines": ratio_vote("n_dup_lines", "n_lines", good_to=0.05, bad_from=0.5),
        },
        "words": {
            "word_length": F.when((length < 2) | (length > 20), BAD).when(length.between(3, 12), GOOD).otherwise(ABSTAIN),
            "odd_words": ratio_vote("n_odd_words", "n_words", good_to=0.1, bad_from=0.4),
        },
    }


def good_probability(
    patterns: np.ndarray, counts: np.ndarray, properties: list[str], rounds: int = 100, belief: float = 10.0
) -> np.ndarray:
    """Probability that a text with each combination of votes is good.

    ``patterns`` has a row per combination and a column per rule, whose property
    ``properties`` names; ``counts`` is how many documents cast it. Texts are good
    or bad in one of the properties. The first guess takes a text as bad where at
    least two rules of a property say so. An abstention says nothing about a text.
    ``belief`` is the number of documents of each class that are assumed before
    looking: they keep the classes apart in a small corpus, or where no text is
    bad in some property, and lose their weight as documents are added.
    """
    kinds = sorted(set(properties))
    own = np.array([[rule == kind for rule in properties] for kind in kinds])
    cast = np.stack([patterns == vote for vote in (BAD, GOOD)], axis=2).astype(float)
    assumed = np.where(own[:, :, None], [0.9, 0.1], [0.05, 0.95])
    assumed = belief * np.concatenate([np.broadcast_to([0.02, 0.98], (1, *assumed.shape[1:])), assumed])

    bad_votes = (patterns == BAD).astype(float) @ own.T
    member = np.column_stack([np.full(len(patterns), 0.5), np.where(bad_votes >= 2, bad_votes, 0.01)])
    member /= member.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        mass = counts[:, None] * member
        share = (mass.sum(axis=0) + 1) / (mass.sum() + member.shape[1])
        rates = np.einsum("pc,prv->crv", mass, cast) + assumed
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.log(share) + np.einsum("prv,crv->pc", cast, np.log(rates))
        member = np.exp(logs - logs.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    return member[:, 0]


def judge(docs: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, its signals, ``base_failed``, ``good_probability`` and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words or with more than 20% of
    their words in repeated five-word windows; they are never kept. A null or
    blank text has no words and fails; repeated rows are judged alike; null ids
    are returned; other columns are not read; an empty table gives an empty result.
    """
    counted = docs.select(F.col(f"`{id_col}`").alias(id_col), signal_columns(F.col(f"`{text_col}`")).alias("signals"))
    counted = materialize(counted.select(id_col, "signals.*"))
    rules = [(kind, vote) for kind, group in votes().items() for vote in group.values()]
    voted = counted.select("*", F.array(*[vote for _, vote in rules]).alias("votes"))

    cast = voted.groupBy("votes").count().collect()  # at most 3 ** rules rows
    probability = F.lit(None).cast("double")
    if cast:
        patterns = np.array([row["votes"] for row in cast]).reshape(-1, len(rules))
        counts = np.array([row["count"] for row in cast], float)
        good = good_probability(patterns, counts, [kind for kind, _ in rules])
        table = docs.sparkSession.createDataFrame(
            [(row["votes"], float(p)) for row, p in zip(cast, good, strict=True)],
            "votes array<int>, good_probability double",
        )
        voted = voted.join(F.broadcast(table), "votes")
        probability = F.col("good_probability")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.select(
        id_col,
        *Signals._fields,
        failed.alias("base_failed"),
        (~failed & (probability >= threshold)).alias("kept"),
        probability.alias("good_probability"),
    )
