"""Language identification by cross-parsing against suffix automata of labelled text.

A text is cut greedily into the longest phrases that occur in a language's
sample. The better the language fits, the longer and fewer the phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.token_files import text_batches

UNKNOWN = "und"
#: The labelled sample of a language is at most so many passages of so many characters.
SAMPLE_PASSAGES = 96
PASSAGE_CHARS = 400
#: Letters that have a symbol of their own; all others share one.
LETTERS = 60
#: Parsing starts anew after so many symbols, so that long texts are parsed in parallel.
BLOCK = 256
#: A text that needs over so many times the phrases of text in its best language is in none of them.
MAX_RATE = 3.0
#: Added to the length of each text, about a phrase, so that very short texts are not taken for foreign ones.
SPARE = 5
RESTART = 1 << 30


def _suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """The transitions of the automaton of all substrings, as a table of states by symbols; -1 for none."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            to = moves[at][symbol]
            if lengths[to] == lengths[at] + 1:
                links[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                lengths.append(lengths[at] + 1)
                links.append(links[to])
                links[to] = links[new] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = links[at]
        last = new
    table = np.full((len(moves), size), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


@dataclass
class LanguageModel:
    """Per language an automaton whose dead ends lead on from its start, and its own text's phrases a symbol."""

    langs: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    own_rates: np.ndarray

    @classmethod
    def fit(cls, passages: dict[str, list[str]]) -> LanguageModel:
        """Half of each language's passages make its automaton, the other half measure its own rate."""
        letters = Counter(c for texts in passages.values() for t in texts for c in t.lower() if c.isalpha())
        symbols = np.fromiter((2 * chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
        for i, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:LETTERS]):
            symbols[ord(letter)] = 3 + i
        symbols[symbols == 0] = 1
        model = cls(sorted(passages), symbols, [], np.ones(len(passages)))
        size = 3 + LETTERS
        for lang in model.langs:
            learned = passages[lang][: -(-len(passages[lang]) // 2)]
            table = _suffix_automaton(np.concatenate([model.read(t) for t in learned]).tolist(), size)
            restart = np.where(table[0] < 0, 0, table[0]) | RESTART
            full = np.where(table < 0, restart, table)
            full[:, 0] = np.arange(len(full))
            model.tables.append(full.astype(np.int32).ravel())
        for i, lang in enumerate(model.langs):
            measured = passages[lang][-(-len(passages[lang]) // 2) :] or passages[lang]
            model.own_rates[i] = max(1e-9, float(np.mean(model.rates(measured)[:, i])))
        return model

    def read(self, text: str) -> np.ndarray:
        """``text`` as symbols: lower-case letters, and 1 for whatever stands between them."""
        found = self.symbols[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
        return found[(found != 1) | (np.append(1, found[:-1]) != 1)]

    def rates(self, texts: list[str]) -> np.ndarray:
        """Phrases a symbol of each text in each language, in parts of the language's own rate."""
        read = [self.read(t) for t in texts]
        sizes = np.array([len(r) for r in read])
        blocks = np.maximum(1, -(-sizes // BLOCK))
        first = np.cumsum(blocks) - blocks
        lanes = np.zeros((int(blocks.sum()), BLOCK), np.uint8)
        flat = lanes.ravel()
        for at, r in zip(first * BLOCK, read, strict=True):
            flat[at : at + len(r)] = r
        columns = np.ascontiguousarray(lanes.T).astype(np.int32)
        width = 3 + LETTERS
        found = np.empty((len(texts), len(self.langs)))
        for i, table in enumerate(self.tables):
            state, phrases = np.zeros(len(lanes), np.int32), np.ones(len(lanes), np.int32)
            for column in columns:
                move = table[state * width + column]
                phrases += move >> 30
                state = move & (RESTART - 1)
            found[:, i] = np.add.reduceat(phrases, first) / (sizes + SPARE) / self.own_rates[i]
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rate of each text; of languages that fit alike, the first by name."""
        langs, scores, best = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.inf)
        known = [i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t)]
        if known and self.langs:
            rates = self.rates([texts[i] for i in known])
            order = np.sort(rates, axis=1)
            for i, lang in zip(known, rates.argmin(axis=1), strict=True):
                langs[i] = self.langs[lang]
            best[known] = order[:, 0]
            scores[known] = 1 - order[:, 0] / order[:, 1] if len(self.langs) > 1 else 1.0
        return langs, scores, best


def held_out(doc_id: Column) -> Column:
    """Whether a document never serves for learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_languages(docs: DataFrame, passages: int = SAMPLE_PASSAGES, chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Learn every value of ``lang`` from documents that are not held out.

    Of each language, ``passages`` documents are taken by a hash of their id,
    and of each a passage of ``chars`` characters at a place that the hash
    gives too. Rows without ``lang``, ``doc_id`` or a letter teach nothing.
    """
    labelled = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).where(F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("doc_id")
    start = F.pmod(order, F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    chosen = labelled.select("lang", "doc_id", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")).alias("n"))
    chosen = chosen.where(F.col("n") <= passages)
    taken = labelled.join(F.broadcast(chosen.select("doc_id", "n")), "doc_id").select("lang", "n", F.substring("text", start.cast("int"), F.lit(chars)).alias("t"))
    found: dict[str, list[str]] = {}
    for row in taken.orderBy("lang", "n", "t").collect():
        found.setdefault(row["lang"], []).append(row["t"])
    return LanguageModel.fit(found)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rate``.

    Only ``text`` is looked at. A text that is null or has no letter is
    ``und``, with score 0 and no rate, as is every text where nothing could be
    learned. The three columns replace any that ``docs`` has under these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for part in text_batches(iter([pd.DataFrame({"text": batch})])):
                langs, scores, rates = shared.value.predict(part["text"].tolist())
                parts.append(pd.DataFrame({"lang_pred": langs, "score": scores, "rate": rates}))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "rate": []})

    guess = F.pandas_udf(found, "lang_pred string, score double, rate double")
    named = docs.withColumn("_guess", guess("text"))
    return named.withColumns({name: F.col("_guess")[name] for name in ("lang_pred", "score", "rate")}).drop("_guess")


def in_known_languages(docs: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``lang`` teaches, unchanged."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("rate") <= max_rate)).select(*docs.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
