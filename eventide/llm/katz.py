"""Scores of texts under a word bigram model with Katz backoff.

Counts are discounted after Good and Turing, and what this frees goes to the next shorter
n-gram, with weights that make each distribution sum to one. The probability of a word is
looked up as a bigram; if the pair was never seen, as the weight of its history times the
word alone; and if that is new too, as a share of what is left for unseen words.

The corpus is stored once as blocks of some million words coded by a dictionary of their own,
a file each. The count tables are partitioned by hash. A block asks each part of a table for
the n-grams it holds, each once however often it occurs, and gets their counts back. So a very
common word or pair costs no more than one entry a block, and no table must fit in one task.
Pairs lie with their history, but those of a common history are spread over several parts by
their second word, and what the parts know of that history is summed.

Block files lie in a folder that all executors reach, named by a URI that pyarrow can open.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.folds import in_fold
from eventide.llm.textbytes import Hasher, mix, pack, pieces, unpack
from eventide.llm.warc import place
from eventide.session import checkpoint_root

BLOCK_TOKENS = 1 << 21
PART_TOKENS = 4_000_000
#: A history that occurs more often than this is spread over several parts.
SPREAD_TOKENS = 500_000
DISCOUNTED = 5
END = np.uint64(0)


def table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns)})


BLOCK_ARRAYS = {"ids": np.int64, "nameless": np.uint8, "edges": np.int64, "learn": np.uint8, "codes": np.uint32, "words": np.uint64}


def load(folder: str, block: int) -> dict[str, np.ndarray]:
    system, top = place(folder)
    row = pq.read_table(f"{top}/{block}.parquet", filesystem=system, partitioning=None).to_pylist()[0]
    return {name: unpack(row[name], kind) for name, kind in BLOCK_ARRAYS.items()}


def encoded(documents: DataFrame, folder: str) -> DataFrame:
    """Write whole documents (``doc_id, text, learn``) as blocks; returns ``block, tokens, learnt``.

    Every text ends in an end token. ``words`` are the sorted hashes of a block's distinct
    tokens and ``codes`` places in them. A repeated task writes new files under new names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = Hasher(), [], 0
        system, top = place(folder)
        system.create_dir(top, recursive=True)

        def block() -> pa.RecordBatch:
            ids, nameless, learn, n, tokens = (np.concatenate(c) for c in zip(*held))
            words, codes = np.unique(tokens, return_inverse=True)
            arrays = {"ids": ids, "nameless": nameless, "edges": np.concatenate([[0], np.cumsum(n)]), "learn": learn,
                      "codes": codes.astype(np.uint32), "words": words}
            name = uuid.uuid4().int >> 65
            pq.write_table(pa.table({k: [pack(x)] for k, x in arrays.items()}), f"{top}/{name}.parquet",
                           filesystem=system, compression="none", use_dictionary=False)
            return pa.RecordBatch.from_pydict({"block": [name], "tokens": [int(n.sum())],
                                               "learnt": [int(n[learn > 0].sum())]})

        for batch in batches:
            ids, nameless = batch["doc_id"].fill_null(0).to_numpy(), batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for piece in pieces(batch["text"], lower=True):
                words = hasher.spans(hasher.running(piece.data), piece.starts, piece.ends)
                tokens = np.insert(np.maximum(words, np.uint64(1)), piece.bounds[1:], END)
                held.append((ids[piece.lo:piece.hi], nameless[piece.lo:piece.hi].astype(np.uint8),
                             learn[piece.lo:piece.hi].astype(np.uint8), piece.n_words + 1, tokens))
                size += tokens.size
                if size >= BLOCK_TOKENS:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    return documents.select(F.col("doc_id").cast("long"), "text", "learn").mapInArrow(
        run, "block long, tokens long, learnt long")


def token_learn(block: dict) -> np.ndarray:
    return np.repeat(block["learn"] > 0, np.diff(block["edges"]))


def part_cuts_at(parts: int) -> np.ndarray:
    """The least hash of each table part but the first."""
    return (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)


def part_cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Borders of the table parts among sorted hashes."""
    return np.concatenate([[0], np.searchsorted(words, part_cuts_at(parts)), [words.size]]).astype(np.int64)


def spectrum(counts: np.ndarray) -> np.ndarray:
    """How many n-grams were seen once, twice and so on, up to one over :data:`DISCOUNTED`."""
    return np.bincount(counts[(counts > 0) & (counts <= DISCOUNTED + 1)].astype(np.int64), minlength=DISCOUNTED + 2)[1:]


WORD_ASKS = "part long, block long, words binary, counts binary, uses binary"
WORD_ANSWERS = "part long, block long, counts binary, spreads binary, spectrum binary, types long"


def word_asks(blocks: DataFrame, folder: str, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = load(folder, row["block"])
                counts = np.bincount(block["codes"][token_learn(block)], minlength=block["words"].size).astype(np.uint32)
                uses = np.bincount(block["codes"], minlength=block["words"].size).astype(np.uint32)
                cuts = part_cuts(block["words"], parts)
                yield from table(WORD_ASKS, [
                    (part, row["block"], pack(block["words"][lo:hi]), pack(counts[lo:hi]), pack(uses[lo:hi]))
                    for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]).to_batches()

    return blocks.mapInArrow(run, WORD_ASKS)


def word_answers(asks: pa.Table, spread_tokens: int) -> pa.Table:
    """The counts of one part of the word table, for each block in the order in which it asked.

    ``spreads`` says over how many places the pairs of a word as history are spread.
    """
    rows = asks.to_pylist()
    asked = [unpack(r["words"], np.uint64) for r in rows]
    words, own = np.concatenate(asked), np.concatenate([unpack(r["counts"], np.uint32) for r in rows])
    _, at = np.unique(words, return_inverse=True)
    counts = np.bincount(at, own)
    uses = np.bincount(at, np.concatenate([unpack(r["uses"], np.uint32) for r in rows]))
    spreads = (1 + uses // spread_tokens)[at].astype(np.uint32)
    seen, answers = counts[at].astype(np.uint32), np.cumsum([0, *map(len, asked)])
    extra = [(spectrum(counts).tobytes(), int((counts > 0).sum()))] + [(None, 0)] * (len(rows) - 1)
    return table(WORD_ANSWERS, [(r["part"], r["block"], pack(seen[lo:hi]), pack(spreads[lo:hi]), *x)
                                for r, lo, hi, x in zip(rows, answers, answers[1:], extra)])


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to :data:`DISCOUNTED`; larger counts stay as they are.

    Where the counts of counts are too thin to give a factor between 0 and 1, half a count is
    taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(seen.astype(float), 1e-9)
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    factor = ((r + 1) * n[1:] / n[:-1] / r - beyond) / (1 - beyond if abs(1 - beyond) > 1e-9 else 1e-9)
    return np.concatenate([[0.0], np.where((factor > 0) & (factor < 1) & (seen[:-1] > 0), factor, 1 - 0.5 / r)])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED).astype(np.int64)], 1.0)


class WordModel:
    """Probabilities of single words; the mass left over is shared by as many new words as were seen once."""

    def __init__(self, total: int, types: int, seen: np.ndarray):
        self.total, self.types, self.factors = total, types, discounts(seen)
        r = np.arange(1, DISCOUNTED + 1)
        left = float((seen[:-1] * r * (1 - self.factors[1:])).sum()) or 1.0
        self.scale = 1 / (total if (seen[:-1] > 0).any() else total + 1)
        self.new = left * self.scale / (int(seen[0]) + 1)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) * self.scale, self.new)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Add-one estimate, as log10."""
        return np.log10((counts + 1.0) / (self.total + self.types + 1))


PAIR_ASKS = "part long, block long, firsts binary, spreads binary, runs binary, seconds binary, shares binary, counts binary"
PAIR_ANSWERS = "part long, block long, counts binary, histories binary, asked binary, spectrum binary, spread binary, spread_facts binary"


def pairs_of(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (history, word) codes of a block, sorted, and the pair of each token.

    The history of a text's first token is an end token.
    """
    before = np.empty_like(block["codes"])
    before[1:] = block["codes"][:-1]
    before[:1] = 0  # the end token has the smallest hash
    return np.unique(before.astype(np.uint64) << np.uint64(32) | block["codes"], return_inverse=True)


def placed(block: dict, pairs: np.ndarray, spreads: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """The order of pairs by part and history, the parts' borders in it, and where a history begins there."""
    first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    keys, wide = block["words"][first], np.flatnonzero(spreads[first] > 1)
    rank = mix(block["words"][second[wide]]) % spreads[first[wide]].astype(np.uint64)
    keys[wide] = mix(keys[wide] + rank * np.uint64(0x9E3779B97F4A7C15))
    part = np.searchsorted(part_cuts_at(parts), keys, "right")
    order = np.argsort(part, kind="stable")
    part, first = part[order], first[order]
    begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (first[1:] != first[:-1])))
    return order, np.searchsorted(part, np.arange(parts + 1)), begins


def answers_of(row: dict, field: str, name: str, kind: type) -> np.ndarray:
    return np.concatenate([unpack(a[name], kind) for a in sorted(row[field], key=lambda a: a["part"])])


def pair_asks(blocks: DataFrame, folder: str, words: WordModel, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = load(folder, row["block"])
                share = words(answers_of(row, "of_words", "counts", np.uint32)).astype(np.float32)
                pairs, at = pairs_of(block)
                counts = np.bincount(at[token_learn(block)], minlength=pairs.size).astype(np.uint32)
                spreads = answers_of(row, "of_words", "spreads", np.uint32)
                order, cuts, _ = placed(block, pairs, spreads, parts)
                first, second = (pairs[order] >> np.uint64(32)).astype(np.int64), (pairs[order] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                counts = counts[order]
                for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    if hi > lo:
                        used, runs = np.unique(first[lo:hi], return_counts=True)
                        yield from table(PAIR_ASKS, [(part, row["block"], *map(pack, (
                            block["words"][used], spreads[used], runs.astype(np.uint32), block["words"][second[lo:hi]],
                            share[second[lo:hi]], counts[lo:hi])))]).to_batches()

    return blocks.mapInArrow(run, PAIR_ASKS)


def pair_answers(asks: pa.Table) -> pa.Table:
    """Pair counts of one part, and for each history what its backoff weight follows from.

    These are, per history, the pairs seen once to :data:`DISCOUNTED` times, the sum of larger
    counts, and the summed single-word probability of all words seen after it. Those of spread
    histories hold for this part alone and are given once more by themselves, to be summed; ``asked``
    has those that a block needs.
    """
    rows = asks.to_pylist()
    get = lambda name, kind: [unpack(r[name], kind) for r in rows]
    firsts, seconds = get("firsts", np.uint64), get("seconds", np.uint64)
    spreads = get("spreads", np.uint32)
    needed = [words[spread > 1].tobytes() for words, spread in zip(firsts, spreads)]
    asked, used = (np.cumsum([0, *map(len, x)]) for x in (seconds, firsts))
    firsts, runs = np.concatenate(firsts), np.concatenate(get("runs", np.uint32))
    histories, of = np.unique(firsts, return_inverse=True)
    first = np.repeat(of, runs)
    _, one, at = np.unique(mix(np.concatenate(seconds)) + histories[first] * np.uint64(0x9E3779B97F4A7C15),
                           return_index=True, return_inverse=True)
    counts = np.bincount(at, np.concatenate(get("counts", np.uint32)))
    seen, history, share = counts > 0, first[one], np.concatenate(get("shares", np.float32))[one].astype(float)
    facts = [np.bincount(history[counts == r], minlength=histories.size) for r in range(1, DISCOUNTED + 1)]
    facts += [np.bincount(history, np.where(counts > DISCOUNTED, counts, 0), histories.size),
              np.bincount(history[seen], share[seen], histories.size)]
    facts = np.stack(facts, axis=1).astype(np.float32)
    back = counts[at].astype(np.uint32)
    wide = np.unique(of[np.concatenate(spreads) > 1])
    extra = spectrum(counts).tobytes(), histories[wide].tobytes(), facts[wide].tobytes()
    return table(PAIR_ANSWERS, [
        (r["part"], r["block"], pack(back[asked[k]:asked[k + 1]]), pack(facts[of[used[k]:used[k + 1]]].ravel()), needed[k],
         *(extra if k == 0 else (None, None, None))) for k, r in enumerate(rows)])


def log_probabilities(counts: np.ndarray, facts: np.ndarray, alone: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """log10 P(word | history) from the pair's count, its history's facts and P(word)."""
    facts = facts.astype(float)
    r = np.arange(1, DISCOUNTED + 1)
    total = (facts[:, :DISCOUNTED] * r).sum(1) + facts[:, DISCOUNTED]
    kept = (facts[:, :DISCOUNTED] * r * factors[1:]).sum(1) + facts[:, DISCOUNTED]
    scale = np.maximum(np.where(total - kept > 1e-9, total, total + 1), 1)  # a history must leave something
    weight = np.where(total > 0, (1 - kept / scale) / np.maximum(1 - facts[:, -1], 1e-9), 1.0)
    return np.log10(np.where(counts > 0, discounted(counts, factors) / scale, weight * alone))


def scores(documents: DataFrame) -> DataFrame:
    """Scores of every row of ``doc_id, text, learn``; the model learns from rows with ``learn``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Both scores are
    log10 probabilities of the whole text: of single words with one added to each count, and of
    the backoff model. A null or empty text is one end token. Each row is scored by itself, so repeated
    rows and equal or null ids stay as they are; repeated texts count as often as they occur.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/ngrams-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    files = f"{folder}/blocks"
    blocks = stored(encoded(documents, files), "manifest")
    n, tokens, total = blocks.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "learnt"))).first()
    parts = 1 + tokens // PART_TOKENS
    spread_tokens = SPREAD_TOKENS

    def answer_words(asks: pa.Table) -> pa.Table:
        return word_answers(asks, spread_tokens)

    asks = word_asks(blocks.repartition(max(1, min(n, 10_000))), files, parts)
    of_words = stored(asks.groupBy("part").applyInArrow(answer_words, WORD_ANSWERS), "words")
    types = of_words.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    words = WordModel(total, types, sum_spectra(of_words))

    gathered = lambda answers, name, *fields: answers.groupBy("block").agg(
        F.collect_list(F.struct("part", *fields)).alias(name))
    with_words = gathered(of_words, "of_words", "counts", "spreads")
    asks = pair_asks(with_words.repartition(max(1, min(n, 10_000))), files, words, parts)
    of_pairs = stored(asks.groupBy("part").applyInArrow(pair_answers, PAIR_ANSWERS), "pairs")
    factors = discounts(sum_spectra(of_pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = load(files, row["block"])
                counts = answers_of(row, "of_words", "counts", np.uint32)
                pairs, at = pairs_of(block)
                first = (pairs >> np.uint64(32)).astype(np.int64)
                order, _, begins = placed(block, pairs, answers_of(row, "of_words", "spreads", np.uint32), parts)
                facts = np.zeros((block["words"].size, DISCOUNTED + 2), np.float32)
                facts[first[order][begins]] = answers_of(row, "of_pairs", "histories", np.float32).reshape(-1, DISCOUNTED + 2)
                for history in row["of_spread"] or []:
                    facts[np.searchsorted(block["words"], np.int64(history["word"]).view(np.uint64))] = history["facts"]
                seen = np.empty(pairs.size, np.uint32)
                seen[order] = answers_of(row, "of_pairs", "counts", np.uint32)
                second = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
                each = log_probabilities(seen, facts[first],
                                         words(counts[second]), factors)
                add = lambda x: np.add.reduceat(x, block["edges"][:-1])
                n = np.diff(block["edges"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["ids"], mask=block["nameless"] > 0), "n_tokens": n, "n_known": add((counts > 0)[block["codes"]].astype(np.int64)),
                    "train_tokens": np.full(n.size, total), "base_score": add(words.base(counts)[block["codes"]]),
                    "score": add(each[at])})

    answered = with_words.join(gathered(of_pairs, "of_pairs", "counts", "histories"), "block")
    return answered.join(spread_histories(of_pairs), "block", "left").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def sum_spectra(answers: DataFrame) -> np.ndarray:
    """Counts of counts over all parts; one small row a part reaches the driver."""
    rows = answers.where("spectrum is not null").select("spectrum").collect()
    return sum((np.frombuffer(r["spectrum"], np.int64) for r in rows), np.zeros(DISCOUNTED + 1, np.int64))


def spread_histories(answers: DataFrame) -> DataFrame:
    """For each block, the spread histories it needs with their facts summed over all parts: ``block, of_spread``."""
    names = [f"f{k}" for k in range(DISCOUNTED + 2)]

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(x.as_buffer(), np.int64) for x in batch["asked"]]
            blocks = np.repeat(batch["block"].to_numpy(), [w.size for w in words])
            yield pa.RecordBatch.from_pydict({"block": blocks, "word": np.concatenate([np.empty(0, np.int64), *words])})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, facts in zip(batch["spread"], batch["spread_facts"]):
                each = np.frombuffer(facts.as_buffer(), np.float32).reshape(-1, len(names)).astype(float)
                yield pa.RecordBatch.from_pydict({"word": np.frombuffer(words.as_buffer(), np.int64), **dict(zip(names, each.T.copy()))})

    facts = (answers.where("spread is not null").select("spread", "spread_facts")
             .mapInArrow(parts, ", ".join(["word long", *(f"{n} double" for n in names)]))
             .groupBy("word").agg(F.array(*(F.sum(n) for n in names)).alias("facts")))
    needed = answers.select("block", "asked").mapInArrow(needs, "block long, word long").distinct()
    return needed.join(facts, "word").groupBy("block").agg(F.collect_list(F.struct("word", "facts")).alias("of_spread"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram scores of every document, one fold of seven held out of the counts."""
    held_out = in_fold("doc_id", 7, 2)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return scores(documents).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
